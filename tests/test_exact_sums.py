"""Tests that exact means are independent of summation order. All values are synthetic."""

import math
import random
import sys
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgermill.operators.analyses import summary_by_year_and_type, summary_statistics
from ledgermill.operators.exact_sums import sum_terms, to_sum_term, exact_mean
from ledgermill.operators.quality import default_record_impact
from ledgermill.schemas import DEFAULT_RECORD, GOLD_TABLES, GoldTables
from tests.support import make_gold_rows, collect_rows, table


def true_mean(values: list) -> float | None:
    non_null = [Fraction(value) for value in values if value is not None]
    return float(sum(non_null) / len(non_null)) if non_null else None


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_mean_rounds_to_nearest_double(spark, partitions):
    rng = random.Random(0)
    max_float = sys.float_info.max
    min_subnormal = math.ulp(0)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    groups = [
        [math.nextafter(power, towards)]
        for power in powers
        for towards in (0, power, max_float)
    ]
    groups += [
        [max_float] * 3,
        [max_float, min_subnormal, -max_float],
        [min_subnormal, min_subnormal, 0.0],
        [1.005] * 3,
        [-0.1] * 999,
    ]
    groups += [[None], [None, -0.0]]
    groups += permutations([1e20, 3000.0, -1e20])
    for max_exponent in (2, 30, 1000):
        for _ in range(50):
            values = [
                math.ldexp(rng.uniform(-1, 1), rng.randint(-max_exponent, max_exponent))
                for _ in range(20)
            ]
            groups.append(
                [*values, None, *(-value for value in sorted(values, key=abs)[3:])]
            )
    rows = [
        {"group": group_id, "x": value}
        for group_id, group in enumerate(groups)
        for value in group
    ]
    repartitioned_df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(
        partitions
    )
    terms_df = repartitioned_df.select("group", *to_sum_term("x", col("x")))
    means_df = sum_terms(terms_df, ["group"]).groupBy("group").agg(exact_mean("x"))
    assert dict(collect_rows(means_df)) == dict(enumerate(map(true_mean, groups)))


@pytest.mark.parametrize("partitions", [1, 5])
def test_large_opposite_values_cancel_regardless_of_order_and_partitioning(
    spark, partitions
):
    filings = [
        {"company_name": "Oak", "fiscal_year": str(year), "revenue": revenue}
        for year, revenues in enumerate(permutations([1e20, 3000, -1e20]))
        for revenue in revenues
    ]
    gold = GoldTables(
        *(
            table(spark, name, make_gold_rows(filings)[name]).coalesce(partitions)
            for name in GOLD_TABLES
        )
    )
    assert collect_rows(summary_statistics(gold)) == [(1.0, None, None)]
    assert (
        collect_rows(summary_by_year_and_type(gold).select("avg_revenue_billions"))
        == [(1.0,)] * 13
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_means_are_exact_with_and_without_default_records(spark, partitions):
    revenues = [1e20, 3000.0, -1e20, 0.0, None]
    max_float = sys.float_info.max
    base_record = {
        "company_name": "Oak",
        "fiscal_year": "2020",
        "total_assets": max_float,
    }
    rows = make_gold_rows(
        [*(base_record | {"revenue": revenue} for revenue in revenues), DEFAULT_RECORD]
    )
    gold = GoldTables(
        *(table(spark, name, rows[name]).coalesce(partitions) for name in GOLD_TABLES)
    )
    profiles = {row[0]: row[1:] for row in collect_rows(default_record_impact(gold))}
    assert profiles["revenue"] == (6, 1, 1, 1, 600.0, 750.0)
    assert profiles["total_assets"] == (
        6,
        1,
        0,
        0,
        true_mean([max_float] * 5 + [0]),
        max_float,
    )
    assert profiles["net_income"] == (6, 1, 5, 0, 0.0, None)


def test_means_are_weighted_exactly_by_join_fanout(spark):
    revenues = {1: [3e22, 7.0], 2: [-2e22, None, 0.3]}
    flows = {1: [1e-9, 5e15], 2: [-1e16 / 3, 2.5, math.inf]}

    def make_statements_df(table_name: str, metric: str, values: dict):
        rows = [
            {"id": 0, "document_id": key, metric: value}
            for key in values
            for value in values[key]
        ]
        return table(spark, table_name, rows)

    gold = GoldTables(
        table(
            spark,
            "gold_documents",
            [
                {"id": key, "company_name": "Oak", "fiscal_year": "2020"}
                for key in revenues
            ],
        ),
        make_statements_df("income_statements", "revenue", revenues),
        table(spark, "balance_sheets", []),
        make_statements_df("cash_flows", "operating_cash_flow", flows),
    )
    pairs = [
        (revenue, flow)
        for key in revenues
        for revenue in revenues[key]
        for flow in flows[key]
    ]
    avg_revenue, avg_flow = (
        true_mean([x / 1000 for x in column if x and x < math.inf])
        for column in zip(*pairs)
    )
    overall_df = summary_by_year_and_type(gold).filter("level = 'all'")
    assert collect_rows(overall_df) == [
        ("all", None, None, len(pairs), 1, avg_revenue, None, avg_flow)
    ]
