import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgermill.llm import jobs, jobs_sql
from ledgermill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    make_corpus_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


def brute_force_shard_assignments(
    ids: list, texts: list, num_shards: int
) -> list[tuple]:
    rows = sorted(
        (doc_id is not None, doc_id or 0, len((text or "").encode()) + 1)
        for doc_id, text in zip(ids, texts)
    )
    total_size = sum(size for *_, size in rows)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for has_id, doc_id, size in rows:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append(
            (doc_id if has_id else None, size, offset, shard, shard_counts[shard])
        )
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return assignments


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_shard_assignments_match_brute_force_with_edge_case_rows(spark, shards):
    rng = random.Random(shards)
    texts = (
        [*EDGE_CASE_TEXTS, "é" * 100_000]
        + ["x" * rng.randrange(300) for _ in range(3000)]
        + ["twice"] * 2
    )
    ids = [rng.choice([None, 7, *range(i, i + 30)]) for i in range(len(texts) - 2)] + [
        -(2**63)
    ] * 2
    result_df = assign_shards(
        with_conflicting_columns(make_corpus_df(spark, texts, ids)), shards
    )
    assert_same_rows(
        result_df.select("doc_id", "size", "byte_offset", "shard", "slot"),
        brute_force_shard_assignments(ids, texts, shards),
    )


def test_hot_key_spans_shards_and_large_sizes_do_not_overflow(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id % 50)) AS source"
    )
    result_df = assign_shards(docs_df, 1000, ["source", "doc_id"], lit(10**15))
    assert {count for _, count in result_df.groupBy("shard").count().collect()} == {3}


def test_write_shards_round_trip(spark, tmp_path):
    assigned_df = assign_shards(make_corpus_df(spark, ["abc"] * 12), 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert_same_rows(
        second_shard_df.select("doc_id", "slot", "text"),
        [(4 + slot, slot, "abc") for slot in range(4)],
    )


def test_single_row_empty_input_and_invalid_shard_count(spark):
    assert assign_shards(make_corpus_df(spark, [None]), 8).select(
        "size", "shard", "slot"
    ).collect() == [(1, 4, 0)]
    assert assign_shards(make_corpus_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_corpus_df(spark, []), 0)


def test_job_matches_sql_and_balances_shards_without_python_udfs(spark, python_steps):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = jobs.balanced_shards(spark, data_dir)
    texts = load_sample_texts(data_dir)
    assert_matches_document_sql(result_df, jobs_sql.SHARD_ASSIGNMENTS, data_dir)
    rows, shard_sizes = result_df.collect(), Counter()
    for row in rows:
        assert (row.text_crc32, row.law, row.grown_shard) == (
            zlib.crc32(texts[row.doc_id].encode()),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8)
        <= max(row.size for row in rows)
        for shard in range(8)
    )
    assert python_steps(result_df) == []
