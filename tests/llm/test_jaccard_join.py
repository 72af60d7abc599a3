import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgermill.llm import jaccard_join, jobs, jobs_sql
from ledgermill.llm.jaccard_join import (
    choose_prefix,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    find_connected_components,
    make_corpus_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: str
) -> dict[tuple, float]:
    pairs = (
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left] and sets[right]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def generate_near_duplicate_texts() -> list:
    """Generate clusters of successively edited texts, mixed with small-vocabulary texts and edge cases."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO  Words", "É", "é"]
    for seed, (num_words, num_variants) in enumerate(
        [(120, 90), (60, 40), (300, 12), (12, 8)]
    ):
        cluster = [prose(seed, num_words)]
        for i in range(num_variants):
            text = replace_random_words(
                rng.choice(cluster), 100 * seed + i, rng.choice([0, 1, 1, 2, 3])
            )
            cluster.append(text + " tail" * rng.randrange(3))
        texts += cluster
    texts += [" ".join(rng.choices("ab", k=rng.randrange(3, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_similarity_classes_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, width) for text in texts]
    components = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(sets, threshold)
    )
    expected = [
        (n, len(sets[n]), min(members), len(members), n == min(members))
        for n, members in components.items()
    ]
    result_df = similarity_classes(
        with_conflicting_columns(make_corpus_df(spark, texts)), width, float(threshold)
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "n_shingles", "component_id", "component_size", "is_first"
        ),
        expected,
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.5")])
def test_pairs_between_representatives_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, width) for text in texts]
    rep_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_corpus_df(spark, texts), width, float(threshold)
    )
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in brute_force_similar_pairs(sets, threshold).items()
        if (rep_ids[a], rep_ids[b]) == (a, b)
    ]
    assert_same_rows(pairs_df, expected_pairs)
    assert_same_rows(
        members_df,
        [
            (doc_id, rep_ids[doc_id], len(shingle_set))
            for doc_id, shingle_set in enumerate(sets)
        ],
    )


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    def get_prefix(doc_freqs: list[int]) -> tuple[int, int]:
        return choose_prefix(
            20, np.array(doc_freqs), np.ones(len(doc_freqs), int), Fraction("0.8")
        )

    assert get_prefix([2] * 3 + [10_000] * 17) == (5, 1)
    assert get_prefix([2] * 4 + [10_000] * 16) == (6, 2)
    assert get_prefix([2] * 7 + [10_000] * 13) == (9, 5)
    assert get_prefix([2] * 17) == (2, 1)


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard_join._PrefixIndex.verified
    monkeypatch.setattr(
        jaccard_join._PrefixIndex,
        "verified",
        lambda index, pairs: pair_counts.append(pairs.count())
        or original_verified(index, pairs),
    )
    result_df = similarity_classes(
        make_corpus_df(
            spark, [replace_random_words(prose(0, 150), seed, 1) for seed in range(900)]
        ),
        3,
        0.9,
    )
    assert result_df.select("component_id", "component_size").distinct().collect() == [
        (0, 900)
    ]
    assert pair_counts[0] < 10 * 900 and pair_counts[1] == 0


def test_deduplication_handles_ties_duplicate_rows_null_ids_and_long_texts(spark):
    long_text = prose(1, 150_000)
    eight_words = "a b c d e f g h"
    rows = [
        (1, eight_words),
        (2, f"{eight_words} i"),
        (3, long_text),
        (4, replace_random_words(long_text, 0, 50)),
        (5, "said twice"),
        (5, "said twice"),
        (5, "same id, other text"),
        (None, "said twice"),
        (None, "no id"),
        (6, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[i] for i in (0, 2, 4, 6, 8, 9, 10)],
    )


def test_job_matches_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    result_df = jobs.near_duplicate_components(spark, data_dir)
    assert result_df.dtypes[:3] == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_matches_document_sql(result_df, jobs_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)


def test_empty_input_and_invalid_threshold(spark):
    assert similarity_classes(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        similarity_classes(make_corpus_df(spark, []), threshold=0)
