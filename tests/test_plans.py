"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from ledgermill.operators.report import report_entries
from ledgermill.operators.skew import lookup_join, skew_join, tiled_join
from ledgermill.plans import (
    analyses,
    extraction,
    facts,
    loading,
    quality,
    steps,
    trends,
)
from ledgermill.sources.tables import read_gold
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    get_sample_data_dir,
)


@pytest.fixture
def plan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda job: get_query_plan(job(spark, get_sample_data_dir("sf0.01")))


@pytest.mark.parametrize(
    "job",
    [
        analyses.revenue_growth,
        analyses.net_margin,
        analyses.assets_liabilities_change,
        analyses.operating_cash_flow_trend,
        analyses.liquidity_indicator,
        analyses.changes_in_single_series,
        facts.current_period_metrics,
        loading.assign_document_ids,
        trends.margin_peer_ranks,
        extraction.model_latency,
    ],
    ids=lambda job: job.__name__,
)
def test_analyses_are_native_and_distributed(plan, job):
    plan_text = plan(job)
    assert not [
        keyword
        for keyword in ("Python", "SinglePartition", "Cartesian", "NestedLoop")
        if keyword in plan_text
    ]


def test_record_extraction_prunes_file_content_column(plan):
    assert "content:binary" not in plan(extraction.extract_records)


@pytest.mark.parametrize(
    "job", [extraction.superseded_filings, extraction.ground_metrics_in_text]
)
def test_large_columns_are_scanned_at_most_once(plan, job):
    assert (
        len(
            re.findall(
                "content:binary|ReadSchema: struct<file_name:string,text", plan(job)
            )
        )
        <= 1
    )


@pytest.mark.parametrize(
    "job",
    [steps.default_record, steps.numeric_facts, extraction.ground_metrics_in_text],
)
def test_filters_do_not_duplicate_udf_evaluation(plan, job):
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan(job))) == 1


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(tag,nonfraction)" in plan(facts.inconsistent_facts)
    assert "EqualTo(role,assistant)" in plan(steps.latest_assistant_reply)


def test_sample_limit_is_applied_before_shuffle(plan):
    assert "row_number(), 20, Partial" in plan(quality.review_sample)


def test_report_sections_reuse_exchanges(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries_df = report_entries(read_gold(spark, get_sample_data_dir("sf0.001")))
    entries_df.collect()
    assert get_query_plan(entries_df).count("ReusedExchange") >= 4


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (10, False)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("ledgermill.operators.skew.MAX_BROADCAST_BYTES", limit)
    joined_df = lookup_join(spark.range(100), spark.range(5), ["id"])
    assert (
        joined_df.count() == 5
        and ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_hot_keys_when_aqe_is_disabled(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "64"})
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(9000, numPartitions=32).selectExpr("id", key_expr)
    lookup_df = spark.range(3000).toDF("key")
    joined_df = skew_join(
        skewed_df, lookup_df.withColumn("found", lit(True)), ["key"], how
    )
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df.withColumn("found", lit(True)), "key", how)
    )
    partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    if how == "inner":
        partition_sizes |= Counter(
            collect_rows(
                skew_join(lookup_df, skewed_df, ["key"]).select(spark_partition_id())
            )
        )
    assert max(partition_sizes.values()) < 3000 / 4


@pytest.mark.parametrize("partitions", ["32", "2100"])
def test_skew_join_splits_hot_key_in_self_join_with_aggregate(
    spark, configure, partitions
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(rand(0) < 1 / 2, 0).otherwise(col("id"))
    )
    counts_df = skewed_df.groupBy("key").count()
    plain_join_df = skewed_df.join(counts_df, "key")
    skew_join_df = skew_join(skewed_df, counts_df, ["key"])
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in get_query_plan(
        skew_join_df
    ) and "skew=true" not in get_query_plan(plain_join_df)


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(spark):
    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {name}", "greatest(id, 200) AS key")
        for name in ("a", "b")
    )
    joined_rows = (
        tiled_join(left_df, right_df, ["key"], tile_rows=20)
        .select("a", "b", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in joined_rows) == sorted(
        collect_rows(left_df.join(right_df, "key").drop("key"))
    )
    assert max(Counter(row[2] for row in joined_rows).values()) < len(joined_rows) / 3
