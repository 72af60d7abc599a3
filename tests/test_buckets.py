"""Tests for bucketed gold tables. All filings are synthetic."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from ledgermill.operators.analyses import (
    join_statement_documents,
    join_income_cash,
    summary_statistics,
)
from ledgermill.operators.company_years import joined_statements
from ledgermill.plans import analyses, analyses_sql, loading, steps, steps_sql
from ledgermill.schemas import BALANCE, GOLD_TABLES, INCOME, GoldTables
from ledgermill.sinks.buckets import choose_bucket_count
from ledgermill.sinks.gold import compact_gold
from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_gold, read_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_gold_rows,
    get_query_plan,
    make_reply_text,
    write_run_input,
    write_tables,
)

JOINS = [
    lambda gold: join_statement_documents(gold, INCOME),
    lambda gold: join_statement_documents(gold, BALANCE),
    join_income_cash,
    joined_statements,
]


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def with_hot_documents(spark, tmp_path_factory) -> tuple[str, str]:
    """Return unbucketed and bucketed directories of edge-case tables with skewed join keys.

    One document has most of the income rows, and one orphaned document ID has many cash flow rows.
    """
    tables = generate_edge_case_tables(seed=2)
    base_dir = tmp_path_factory.mktemp("hot")
    hot_row = {
        "id": 10**6,
        "document_id": 10**6,
        "company_name": "Hot",
        "fiscal_year": "2020",
        "operating_cash_flow": 5.0,
    }
    tables["gold_documents"].append(hot_row)
    tables["cash_flows"] += [
        hot_row,
        *({"id": 2 * 10**6 + i, "document_id": -(10**6)} for i in range(300)),
    ]
    tables["income_statements"] += [
        hot_row | {"id": 10**6 + i, "revenue": i / 8} for i in range(6000)
    ]
    unbucketed_dir = write_tables(base_dir / "plain", **tables)
    repartitioned_dir = str(base_dir / "spread")
    for name, df in zip(GOLD_TABLES, read_gold(spark, unbucketed_dir)):
        df.repartition(4).write.parquet(f"{repartitioned_dir}/{name}.parquet")
    loading.bucket_gold_tables(
        spark, repartitioned_dir, str(base_dir / "bucketed"), buckets=3
    )
    return unbucketed_dir, str(base_dir / "bucketed")


def test_refreshed_tables_join_without_shuffle_in_new_session(spark, tmp_path):
    output_dir = os.path.relpath(tmp_path / "it's out[1]{a,b}* 100%")
    replies = {f"{i}.pdf": make_reply_text(revenue=i) for i in range(20)}
    loading.refresh_gold_tables(
        spark, write_run_input(tmp_path / "in", replies), output_dir
    )
    assert spark.catalog.listTables() == []
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    gold = read_gold(new_session, output_dir)
    for join in JOINS:
        assert "SortMergeJoin" in get_query_plan(
            join(gold)
        ) and "Exchange" not in get_query_plan(join(gold))
    assert not re.search(
        r"hashpartitioning\((document_)?id", get_query_plan(summary_statistics(gold))
    )
    assert sorted(row.revenue for row in join_income_cash(gold).collect()) == list(
        range(20)
    )


def test_bucketing_preserves_rows_and_query_results(spark, with_hot_documents):
    unbucketed_dir, bucketed_dir = with_hot_documents
    sql_by_job = {
        steps.join_income: steps_sql.JOIN_INCOME,
        steps.join_balance: steps_sql.JOIN_BALANCE,
        steps.join_income_cash: steps_sql.JOIN_INCOME_CASH,
        analyses.analysis_report: analyses_sql.ANALYSIS_REPORT,
        analyses.summary_by_year_and_type: analyses_sql.SUMMARY_BY_YEAR_AND_TYPE,
        analyses.export_joined_statements: analyses_sql.EXPORT_JOINED_STATEMENTS,
    }
    with ThreadPoolExecutor(len(sql_by_job)) as pool:
        list(
            pool.map(
                lambda job: assert_matches_sql(
                    job(spark, bucketed_dir), sql_by_job[job], unbucketed_dir
                ),
                sql_by_job,
            )
        )
        list(
            pool.map(
                assert_same_rows,
                read_gold(spark, bucketed_dir),
                read_gold(spark, unbucketed_dir),
            )
        )


def test_hot_keys_stay_unbucketed_and_use_skew_join(
    spark, with_hot_documents, configure
):
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB"})
    gold = read_gold(spark, with_hot_documents[1])
    assert [df.count() for df in gold.loose] == [1, 6000, 0, 301]
    joined_df = join_income_cash(gold)
    joined_df.collect()
    assert "skew=true" in get_query_plan(
        joined_df
    ) and "Bucketed: true" in get_query_plan(joined_df)


def test_replacing_a_table_discards_bucketed_and_unbucketed_parts(
    spark, with_hot_documents
):
    gold = read_gold(spark, with_hot_documents[1])
    assert join_statement_documents(
        gold._replace(documents=gold.documents.limit(0)), INCOME
    ).isEmpty()


def test_upserted_documents_are_unbucketed_until_compaction(spark, tmp_path, store):
    existing_tables = make_gold_rows(
        [
            {"company_name": name, "fiscal_year": "2020", "revenue": 9}
            for name in ("Kept", "Amended")
        ]
    )
    input_dir = write_run_input(
        tmp_path / "in",
        {name: make_reply_text(company_name=name) for name in ("Amended", "New")},
        **existing_tables,
    )
    loading.upsert_gold_tables(
        spark, input_dir, store.root, datetime(2025, 1, 1, tzinfo=UTC)
    )
    expected = [("Kept", 9.0), ("Amended", 1.0), ("New", 1.0)]
    for gold in (
        read_gold(spark, store.root),
        GoldTables(*read_tables(spark, store.root, *GOLD_TABLES)),
    ):
        assert_same_rows(
            join_income_cash(gold).select("company_name", "revenue"), expected
        )
    compact_gold(TableStore(spark, store.root))
    joined_df = join_income_cash(read_gold(spark, store.root))
    assert "Exchange" not in get_query_plan(joined_df)
    assert_same_rows(joined_df.select("company_name", "revenue"), expected)


def test_bucket_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        choose_bucket_count(spark, row_count)
        for row_count in (0, 1, 10**6, 10**11, 10**13)
    ] == [0, 1, cores, 25_000, 100_000]
