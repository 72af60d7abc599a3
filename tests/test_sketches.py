"""Tests that the approximate jobs stay within their error bounds relative to exact results."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ledgermill.operators.sketches import (
    approx_frequent_concepts,
    daily_concept_summaries,
    estimate_filings_per_concept,
)
from ledgermill.plans import analyses, facts
from tests.support import (
    assert_same_rows,
    make_gold_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def test_approx_quantile_rank_error_is_within_one_percent(spark, tmp_path):
    num_rows = 30_000
    margins = random.Random(0).sample(range(1, num_rows + 1), num_rows)
    filings = [
        {"fiscal_year": "2020", "revenue": 100, "net_income": margin}
        for margin in margins
    ]
    filings += [
        {"fiscal_year": "", "revenue": revenue, "net_income": 1}
        for revenue in (4, 0, -1, None, float("nan"))
    ]
    actual = collect_rows(
        analyses.approx_margin_quantiles(
            spark, write_tables(tmp_path, **make_gold_rows(filings))
        )
    )
    assert [row[1:] for row in actual if row[0] == ""] == [
        (percentile, 1, 25.0) for percentile in (5, 25, 50, 75, 95)
    ]
    errors = [
        abs(margin - num_rows * percentile / 100)
        for _, percentile, count, margin in actual
        if count == num_rows
    ]
    assert len(errors) == 5 and max(errors) <= num_rows / 100


def test_distinct_file_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """SELECT name, count(DISTINCT epoch_us(received_at) // 86400000000), count(DISTINCT file_name)
        FROM tagged_elements WHERE name IS NOT NULL GROUP BY name"""
    assert_same_rows(
        facts.approx_filings_per_concept(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    elements_df = spark.range(600_000).selectExpr(
        "'c' AS name",
        "string(id div 3) AS file_name",
        "timestamp_seconds(86400 * (id % 2)) AS received_at",
    )
    sketches_df = daily_concept_summaries(elements_df)
    assert sketches_df.agg(F.max(length("files"))).first()[0] < 17_000
    ((_, day_count, file_count),) = collect_rows(
        estimate_filings_per_concept(sketches_df)
    )
    assert day_count == 2 and abs(file_count - 200_000) <= 0.05 * 200_000


def test_empty_input_returns_no_frequent_concepts(spark, empty_dir):
    assert facts.approx_frequent_concepts(spark, empty_dir).collect() == []


def test_frequent_concepts_are_detected_in_long_tailed_data(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    name = "CASE WHEN id < 60000 THEN 'hot' WHEN id < 61000 THEN '' WHEN id < 61799 THEN 'rare' WHEN id < 200000"
    elements_df = (
        spark.range(210_000)
        .selectExpr(f"{name} THEN string(id) END AS name")
        .repartition(4)
    )
    estimates = {
        name: (count, total)
        for name, count, total in collect_rows(approx_frequent_concepts(elements_df))
    }
    assert set(estimates) == {"hot", ""}
    for name, exact_count in {"hot": 60_000, "": 1000}.items():
        assert (
            abs(estimates[name][0] - exact_count) <= 200
            and estimates[name][1] == 200_000
        )
