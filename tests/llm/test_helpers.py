import random
import re
import threading
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm import stages
from ledgermill.llm.batches import slice_batch, iter_sorted_groups, sum_over_tasks
from ledgermill.llm.sampling import training_sample
from ledgermill.llm.stages import FREE_SHUFFLES, stored, stores_result
from ledgermill.llm.union_find import MAX_SINGLE_TASK_EDGES, union_find
from ledgermill.llm.words import (
    hash_words,
    build_letter_alphabet,
    build_whitespace_alphabet,
)
from tests.llm.support import find_connected_components, make_corpus_df, prose

SPACED = build_whitespace_alphabet()
LETTERS = build_letter_alphabet()


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \n\t 漢", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    hashes, offsets = hash_words(pa.array(texts, pa.string()), SPACED)
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_letter_alphabet_ignores_case_and_punctuation_across_scripts():
    hashes, offsets = hash_words(
        pa.array(["«Été»—ΚΑΛΌ, हिंदी 42!", "été καλό हिंदी 42"]), LETTERS
    )
    assert offsets.tolist() == [0, 4, 8] and hashes[:4].tolist() == hashes[4:].tolist()


def test_slice_batch_covers_all_rows_and_isolates_oversized_rows():
    batch = pa.record_batch({"text": ["ab", "cd", "x" * 50, None, "", "efg", "hij"]})
    assert [chunk.num_rows for chunk in slice_batch(batch, "text", 5)] == [2, 1, 3, 1]


def test_sorted_groups_are_merged_across_batches():
    batch = pa.record_batch({"a": [1, 1, 1, 1, 2], "b": [1, 2, 2, 2, 2]})
    groups = iter_sorted_groups(
        [batch[:2], batch[2:2], batch[2:3], batch[3:]], ["a", "b"]
    )
    assert [group.num_rows for group in groups] == [1, 3, 1]


def test_arrays_are_summed_over_tasks(spark):
    def generate_arrays(batches):
        return (
            np.full((3, 400), value)
            for batch in batches
            for value in batch["id"].to_pylist()
        )

    assert (
        sum_over_tasks(spark.range(10, numPartitions=4), generate_arrays, (3, 400))
        == 45
    ).all()


@pytest.mark.parametrize("few_edges", [0, 40, MAX_SINGLE_TASK_EDGES])
def test_union_find_on_chain_star_and_random_graphs(spark, python_steps, few_edges):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(-1, node) for node in range(1000, 1300)]
        + [(-7, -7)]
    )
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    roots_df = union_find(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), few_edges
    )
    actual = dict(roots_df.collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert all(
        root in expected[node] and root == actual[min(expected[node])]
        for node, root in actual.items()
    )
    assert python_steps(roots_df) == []


def test_stores_result_deletes_intermediate_files_and_restores_config(spark):
    intermediate_files = []

    @stores_result
    def double_ids(df):
        intermediate_files.append(stored(df).inputFiles()[0])
        return df.selectExpr("2 * id AS id")

    result_df = double_ids(spark.range(3))
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]
    assert not Path(intermediate_files[0].removeprefix("file://")).exists()
    assert spark.conf.get(FREE_SHUFFLES) == "false"


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_write_ends(
    spark, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)
    observed_values = []
    first_writer = threading.Thread(target=stored, args=[spark.range(1)])

    def fake_materialize(df, **_):
        barrier.wait()
        if threading.current_thread() is not first_writer:
            first_writer.join()
        observed_values.append(spark.conf.get(FREE_SHUFFLES))

    monkeypatch.setattr(stages, "materialize", fake_materialize)
    first_writer.start()
    while first_writer.is_alive() and not barrier.n_waiting:
        first_writer.join(0.01)
    stored(spark.range(1))
    assert [*observed_values, spark.conf.get(FREE_SHUFFLES)] == [
        "true",
        "true",
        "false",
    ]


def test_training_sample_deduplicates_text_and_keeps_first_sampled_label(spark):
    labels_df = spark.createDataFrame(
        [(0, "one"), (1, "other")], "doc_id long, label string"
    )
    distinct_rows = training_sample(
        make_corpus_df(spark, ["a text", "another text"]), labels_df, 10, 1000
    ).collect()
    (deduplicated_row,) = training_sample(
        make_corpus_df(spark, ["a text", "a text"]), labels_df, 10, 1000
    ).collect()
    assert deduplicated_row.label == min(distinct_rows, key=lambda row: row.turn).label


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(spark, [prose(seed % 380, 10) for seed in range(400)])
    labels_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 12 THEN 'rare' WHEN id > 20 THEN 'common' END AS label",
    )
    sample = training_sample(docs_df, labels_df, 60, 10**6).collect()
    assert 55 <= len(sample) <= 60 and len({row.text for row in sample}) == len(sample)
    assert sum(row.label == "rare" for row in sample) >= 11
    capped_sample = sorted(
        training_sample(
            docs_df.repartition(7), labels_df.repartition(2), 60, 500
        ).collect(),
        key=lambda row: row.turn,
    )
    assert (
        capped_sample == sorted(sample, key=lambda row: row.turn)[: len(capped_sample)]
    )
    assert (
        sum(row.size for row in capped_sample[:-1])
        < 500
        <= sum(row.size for row in capped_sample)
    )
