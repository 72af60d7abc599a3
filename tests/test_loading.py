"""Tests for loads, upserts and restarts, using synthetic filings and model replies."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, minute

from ledgermill.operators.analyses import revenue_growth
from ledgermill.plans import analyses, loading, quality, snapshots
from ledgermill.schemas import GOLD_TABLES, INCOME
from ledgermill.sinks.exports import REPORT_TEXT_TABLE
from ledgermill.sinks.gold import compact_gold, overwrite_gold, read_stored_gold
from ledgermill.sinks.growth import GROWTH_TABLE, apply_changes, update_growth
from ledgermill.sinks.snapshots import list_snapshot_runs, read_snapshots
from ledgermill.sources.tables import read_gold
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_gold_rows,
    make_reply_text,
    collect_rows,
    write_run_input,
)

RUN_TIME = datetime(2025, 3, 20, 6, tzinfo=UTC)


def collect_gold_rows(version) -> list[list[tuple]]:
    return [sorted(collect_rows(df)) for df in read_stored_gold(version)]


def test_run_publishes_all_outputs_atomically(spark, tmp_path, store, monkeypatch):
    invalid_reply = make_reply_text(revenue="n/a")
    first_dir = write_run_input(
        tmp_path / "first",
        {
            "a.pdf": make_reply_text(net_income=None),
            "b.pdf": invalid_reply,
            "c.pdf": "Sorry.",
        },
    )
    loading.filings_to_report(spark, first_dir, store.root, run_time=RUN_TIME)
    published = store.current()
    assert collect_gold_rows(published)[0] == [
        (1, "Alder Works", "2020", "10-K", RUN_TIME),
        (2, "Unknown", "2023", "10-K", RUN_TIME),
    ]
    assert collect_gold_rows(published)[1] == [
        (1, 1, 1.0, 1.0, None, RUN_TIME),
        (2, 2, 0.0, 0.0, 0.0, RUN_TIME),
    ]
    quarantine_df = published.read("quarantine").select("file_name", "reason", "reply")
    assert collect_rows(quarantine_df) == [("b.pdf", "bad_metric", invalid_reply)]
    assert collect_rows(
        published.read("processing_summary").filter("succeeded").select("file_name")
    ) == [("a.pdf",)]
    part_files = Path(published.paths("results_json")[0]).glob("*.json")
    exported = {
        (record := json.loads(line))["file_name"]: record
        for part_file in part_files
        for line in part_file.open()
    }
    assert sorted(exported) == ["a.pdf", "b.pdf", "c.pdf"]
    assert exported["a.pdf"]["income_statement"] == {
        "revenue": 1,
        "operating_income": 1,
        "net_income": None,
    }

    second_dir = write_run_input(
        tmp_path / "second", {"d.pdf": make_reply_text(company_name="Birch", revenue=4)}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "replace_report", lambda *_: 1 / 0)
        loading.filings_to_report(
            spark, second_dir, store.root, run_time=RUN_TIME + timedelta(1)
        )
    assert store.current().tables == published.tables

    for _ in range(2):
        loading.filings_to_report(
            spark, second_dir, store.root, run_time=RUN_TIME + timedelta(1)
        )
    assert collect_rows(analyses.net_margin(spark, store.root)) == [
        ("Birch", "2020", 25.0)
    ]
    assert_same_rows(
        read_snapshots(store.current(), INCOME).select("run_ts", "company"),
        [
            ("20250320_060000", "Alder Works"),
            ("20250320_060000", "Unknown"),
            ("20250321_060000", "Birch"),
        ],
    )
    assert collect_rows(
        snapshots.snapshot_drift(spark, store.root).select("added", "removed")
    ) == [(1, 1)]
    part_file = next(
        Path(store.root).glob("snapshots/cash_flows/20250320_060000/*/*.parquet")
    )
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_refresh_drops_stale_report(spark, empty_dir, store):
    store.publish(REPORT_TEXT_TABLE, spark.range(1))
    loading.refresh_gold_tables(spark, empty_dir, store.root)
    assert REPORT_TEXT_TABLE not in store.current()


def test_run_without_records_writes_empty_gold_tables_and_no_snapshot(
    spark, tmp_path, store
):
    loading.filings_to_report(
        spark, write_run_input(tmp_path / "data", {"a.pdf": "{}"}), store.root
    )
    assert list_snapshot_runs(store.current(), INCOME) == []
    for name in GOLD_TABLES:
        written = pq.read_table(store.current().paths(name)[0])
        assert (written.num_rows, written.column_names) == (
            0,
            make_arrow_table(name, []).column_names,
        )


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, tmp_path, store):
    existing_filings = [
        {"company_name": name, "fiscal_year": "2020", "revenue": 9}
        for name in ("Kept", "Amended", "Amended")
    ]
    existing_tables = make_gold_rows(existing_filings)
    existing_tables["cash_flows"].append({"id": 4, "document_id": 50})
    replies = {
        "a.pdf": make_reply_text(company_name="Amended", revenue=5),
        "b.pdf": make_reply_text(company_name="Amended", revenue=None),
        "c.pdf": make_reply_text(company_name="New"),
        "d.pdf": make_reply_text(company_name="Kept", revenue="n/a"),
        "e.pdf": "Sorry.",
    }
    input_dir = write_run_input(tmp_path / "data", replies, **existing_tables)
    with store.transaction() as txn:
        overwrite_gold(txn, read_gold(spark, input_dir))

    merged_df = loading.upsert_gold_tables(
        spark, input_dir, store.root, RUN_TIME
    ).select("company_name", "revenue", "change")
    assert_same_rows(
        merged_df,
        [
            ("Kept", 9.0, "kept"),
            ("Amended", None, "replaced"),
            ("New", 1.0, "inserted"),
        ],
    )
    first_run_rows = collect_gold_rows(store.current())
    assert [row[:2] for row in first_run_rows[0]] == [
        (1, "Kept"),
        (51, "Amended"),
        (52, "New"),
    ]
    assert all(
        store.current().paths(name)[0] == store.version(1).paths(name)[0]
        for name in GOLD_TABLES
    )
    assert collect_rows(store.current().read("quarantine").select("file_name")) == [
        ("d.pdf",)
    ]
    assert collect_rows(quality.orphan_statements(spark, store.root)) == [
        ("cash_flows", 4, 50)
    ]
    assert quality.incomplete_documents(spark, store.root).isEmpty()

    loading.upsert_gold_tables(spark, input_dir, store.root, RUN_TIME + timedelta(1))
    assert collect_gold_rows(store.current()) == first_run_rows
    compact_gold(store)
    assert (
        collect_gold_rows(store.current()) == first_run_rows
        and "retired_documents" not in store.current()
    )


def test_upsert_assigns_unique_ids_when_max_bigint_is_in_use(spark, tmp_path, store):
    existing_documents = [
        {"id": 2**63 - offset, "company_name": "Old", "fiscal_year": "2020"}
        for offset in (1, 4)
    ]
    replies = {name: make_reply_text(company_name=name) for name in "ab"}
    loading.upsert_gold_tables(
        spark,
        write_run_input(tmp_path / "data", replies, gold_documents=existing_documents),
        store.root,
    )
    assert len({row[0] for row in collect_gold_rows(store.current())[0]}) == 4


def test_incremental_growth_update_matches_full_rebuild(spark, awkward_dir, store):
    gold = read_gold(spark, awkward_dir)
    previous_name_col = expr("if(company_name = 'x', 'Since removed', company_name)")
    previous_gold = gold._replace(
        documents=gold.documents.filter(minute("created_at") >= 20).withColumn(
            "company_name", previous_name_col
        ),
        income_statements=gold.income_statements.replace(125.5, 99.0, "revenue"),
    )
    update_growth(store, previous_gold)
    changes_df = update_growth(store, gold)
    assert {change for (change,) in collect_rows(changes_df.select("change"))} == {
        "inserted",
        "updated",
        "deleted",
    }
    rebuilt = revenue_growth(gold).toArrow()
    assert_same_rows(GROWTH_TABLE.read(store.current()), rebuilt)

    with store.transaction() as txn:
        apply_changes(txn, changes_df)
    assert_same_rows(GROWTH_TABLE.read(store.current()), rebuilt)
    assert analyses.update_revenue_growth(spark, awkward_dir, store.root).isEmpty()
