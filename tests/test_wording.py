"""Tests for labelling passages by their highest-confidence phrase. All passages and phrases are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermill.learning import wording
from ledgermill.learning.wording import label_passages, learn_metric_phrases
from ledgermill.operators import skew
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    collect_plan_metrics,
)

PHRASE_SCHEMA = "phrase string, metric string, confidence double"


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_label_uses_highest_confidence_phrase_and_last_phrase_on_ties(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    phrase_rows = [
        ("takings", "revenue", 0.8),
        ("gain", "net_income", 0.8),
        ("planned takings", None, 0.9),
    ]
    rows = [
        (1, "Gain and takings: $1"),
        (2, "Planned takings: $2"),
        (3, "Takings"),
        (4, None),
    ]
    rows += [(None, "Gain $3")] * 2
    passages_df = spark.createDataFrame(rows, "number int, passage string")
    expected = [
        (*rows[0], "revenue", 0.8, "takings"),
        (*rows[-1], "net_income", 0.8, "gain"),
    ]
    assert_same_rows(
        label_passages(passages_df, spark.createDataFrame(phrase_rows, PHRASE_SCHEMA)),
        expected,
    )


def test_passage_is_not_duplicated_in_memory_per_phrase(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    words = [
        first + second
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    ]
    phrases_df = spark.createDataFrame(
        [(word, "revenue", 0.7) for word in words], PHRASE_SCHEMA
    )

    def measure_peak_memory(num_passages: int) -> int:
        passages_df = spark.range(num_passages, numPartitions=1).selectExpr(
            "id", f"'{' '.join(words)} $' || id AS passage"
        )
        return max(
            collect_plan_metrics(label_passages(passages_df, phrases_df), "peakMemory")
        )

    assert measure_peak_memory(400) < measure_peak_memory(4) + (16 << 20)


def test_partition_size_stays_bounded_as_input_grows(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(skew, "MAX_TASK_BYTES", 20_000, raising=False)
    num_passages = 1000 * spark.sparkContext.defaultParallelism
    passages_df = spark.range(num_passages, numPartitions=1).selectExpr(
        "id", "'Takings came to $' || id AS passage"
    )
    labelled_df = label_passages(
        passages_df, spark.createDataFrame([("takings", "revenue", 0.7)], PHRASE_SCHEMA)
    )
    partition_sizes = Counter(collect_rows(labelled_df.select(spark_partition_id())))
    assert (
        partition_sizes.total() == num_passages and max(partition_sizes.values()) < 500
    )


def test_uses_shuffled_hash_join_when_phrases_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    passages_df = spark.createDataFrame([("Takings: $1",)], "passage string")
    labelled_df = label_passages(
        passages_df, spark.createDataFrame([("takings", "revenue", 0.7)], PHRASE_SCHEMA)
    )
    assert "ShuffledHashJoin [phrase" in get_query_plan(
        labelled_df
    ) and "Sort [phrase" not in get_query_plan(labelled_df)
    assert_same_rows(labelled_df, [("Takings: $1", "revenue", 0.7, "takings")])


@pytest.mark.parametrize("bytes_per_task", [100, 1 << 20])
def test_training_examples_are_deduplicated_regardless_of_partition_count(
    spark, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(wording, "LABELLED_BYTES_PER_TASK", bytes_per_task)
    examples = [(f"Takings ${i}", "revenue" if i % 4 else None) for i in range(20)] * 2
    phrases_df = learn_metric_phrases(
        spark.createDataFrame(
            [*examples, (None, "revenue")], "passage string, metric string"
        )
    )
    expected_phrases = ["^", "takings", "$", "^ takings", "takings $", "^ takings $"]
    assert_same_rows(
        phrases_df,
        [(phrase, "revenue", 15 / (20 + wording.DOUBT)) for phrase in expected_phrases],
    )
