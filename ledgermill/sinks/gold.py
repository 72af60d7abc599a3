"""Full refresh, merge and read operations for the stored gold tables.

All four tables are bucketed identically by document key, so they join without a shuffle; see `operators.colocation`.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from ledgermill.operators.analyses import select_document_headers
from ledgermill.operators.colocation import (
    BucketedGold,
    filter_documents,
    find_hot_documents,
)
from ledgermill.operators.company_years import COMPANY_YEAR_KEY, joined_statements
from ledgermill.operators.merging import plan_merge
from ledgermill.operators.records import (
    accepted,
    assign_ids,
    build_gold_tables,
    rejected,
)
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import (
    DOCUMENT_KEYS,
    DOCUMENTS_TABLE,
    FIELDS,
    GOLD_TABLES,
    GoldTables,
)
from ledgermill.scratch import materialize
from ledgermill.session import run_concurrently
from ledgermill.sinks.buckets import (
    choose_bucket_count,
    is_bucketed,
    read_bucketed,
    read_table_parts,
    replace_bucketed,
)
from ledgermill.sinks.exports import invalidate_derived_outputs
from ledgermill.sinks.store import Transaction, TableStore, Version

# Records rejected by the latest load, each with its rejection reason.
QUARANTINE_TABLE = "quarantine"
# Every loaded record with its document id, for tracing a document to its source file.
LOADED_RECORDS_TABLE = "loaded_records"
# Ids of documents replaced by merges. Their rows stay in the data files and are filtered out on read.
TOMBSTONES_TABLE = "retired_documents"
# The action taken by the latest merge for each company and year.
MERGE_PLAN_TABLE = "merge_plan"

MAX_ID = 2**63 - 1


def _read_active_parts(version: Version, name: str) -> list[DataFrame]:
    parts = read_table_parts(version, name)
    key = DOCUMENT_KEYS[GOLD_TABLES.index(name)]
    if TOMBSTONES_TABLE not in version:
        return parts
    tombstones_df = version.read(TOMBSTONES_TABLE).toDF(key)
    join_fns = (DataFrame.join, skew_join)
    return [
        join_fn(df, tombstones_df, [key], "left_anti").select(df.columns)
        for df, join_fn in zip(parts, join_fns)
    ]


def read_stored_gold_table(version: Version, name: str) -> DataFrame:
    """Read one gold table, excluding tombstoned rows."""
    return reduce(DataFrame.union, _read_active_parts(version, name))


def read_stored_gold(version: Version) -> GoldTables:
    """Read all four gold tables, keeping track of their bucketed and unbucketed parts."""
    if not is_bucketed(version, DOCUMENTS_TABLE):
        return GoldTables(
            *(read_stored_gold_table(version, name) for name in GOLD_TABLES)
        )
    return BucketedGold.of_parts(
        *map(GoldTables, *(_read_active_parts(version, name) for name in GOLD_TABLES))
    )


def read_stored_filings(version: Version) -> DataFrame:
    """Join the four gold tables and add each document's source file name."""
    source_files_df = version.read(LOADED_RECORDS_TABLE).select(
        "document_id", "file_name"
    )
    joined_df = joined_statements(read_stored_gold(version)).join(
        source_files_df, "document_id", "left"
    )
    return joined_df.select("file_name", "document_id", *FIELDS)


def _overwrite_buckets(txn: Transaction, gold: GoldTables, buckets: int) -> None:
    tables = zip(GOLD_TABLES, gold, DOCUMENT_KEYS)
    run_concurrently(
        txn.spark, [partial(replace_bucketed, txn, *table, buckets) for table in tables]
    )
    txn.forget(TOMBSTONES_TABLE)


def overwrite_gold(
    txn: Transaction, gold: GoldTables, buckets: int | None = None
) -> None:
    """Overwrite the gold tables. `buckets` defaults to a size-based count; hot documents are stored unbucketed."""
    buckets = buckets or choose_bucket_count(txn.spark, gold.documents.count())
    hot_documents_df = materialize(find_hot_documents(gold))
    non_skewed_gold = (
        gold
        if (is_skew_free := hot_documents_df.isEmpty())
        else filter_documents(gold, hot_documents_df, "left_anti")
    )
    repartitioned_gold = GoldTables(
        *(
            df.repartition(buckets or 1, key)
            for df, key in zip(non_skewed_gold, DOCUMENT_KEYS)
        )
    )
    _overwrite_buckets(txn, repartitioned_gold, buckets)
    if not is_skew_free:
        txn.append_all(
            dict(
                zip(GOLD_TABLES, filter_documents(gold, hot_documents_df, "left_semi"))
            )
        )


def compact_gold(store: TableStore) -> None:
    """Rewrite the gold tables, dropping tombstoned rows and bucketing the rows appended by merges."""
    with store.transaction() as txn:
        overwrite_gold(txn, read_stored_gold(txn))


def refresh_gold(
    txn: Transaction,
    records: DataFrame,
    run_time: datetime,
    load_order: Sequence[str] = ("first_filing_id",),
    keep_defaults: bool = True,
) -> None:
    """Overwrite the gold tables with the accepted records and quarantine the rejected ones.

    `records` is read several times, so it should be materialized.
    """
    valid_df = accepted(records, keep_defaults)
    with_ids_df = assign_ids(valid_df, load_order).select(
        "document_id", "file_name", *FIELDS
    )
    # There are no hot documents here, and all four tables inherit their bucketing from a single shuffle of the records.
    buckets = choose_bucket_count(txn.spark, valid_df.count())
    repartitioned_df = with_ids_df.repartition(buckets or 1, "document_id")
    write_records = partial(
        replace_bucketed,
        txn,
        LOADED_RECORDS_TABLE,
        repartitioned_df,
        "document_id",
        buckets,
    )
    run_concurrently(
        txn.spark,
        [write_records, partial(txn.replace, QUARANTINE_TABLE, rejected(records))],
    )
    _overwrite_buckets(
        txn,
        build_gold_tables(read_bucketed(txn, LOADED_RECORDS_TABLE), run_time),
        buckets,
    )
    invalidate_derived_outputs(txn)


def _find_free_id_range_start(version: Version, range_size: int) -> int:
    """Return the start of `range_size` unused ids: after the maximum id in use, or in a gap if that would overflow.

    Ids of orphaned and tombstoned rows count as used, so a new document never joins to their statements.
    """
    documents_df, *statement_dfs = map(version.read, GOLD_TABLES)
    id_dfs = [
        documents_df.select("id"),
        *(df.selectExpr("stack(2, id, document_id)") for df in statement_dfs),
    ]
    used_ids_df = reduce(DataFrame.union, id_dfs)
    max_used_id = used_ids_df.agg(greatest(F.max("id"), lit(0))).first()[0]
    if max_used_id + range_size <= MAX_ID:
        return max_used_id + 1
    used_ranges_df = (
        used_ids_df.filter("id >= 0")
        .selectExpr(f"id div {range_size} AS stretch")
        .distinct()
    )
    preceding_ranges_df = used_ranges_df.selectExpr("stretch - 1 AS stretch")
    return (
        preceding_ranges_df.subtract(used_ranges_df).agg(F.max("stretch")).first()[0]
        * range_size
    )


def merge_gold(txn: Transaction, records: DataFrame, run_time: datetime) -> None:
    """Upsert records by company and year, replacing all existing documents with the same key.

    Only the new rows and tombstones for the replaced documents are written. Default records never overwrite real
    values, and records that are already stored are skipped, so the merge is idempotent.
    """
    plan_df = plan_merge(read_stored_gold(txn), accepted(records, keep_defaults=False))
    txn.replace_all({QUARANTINE_TABLE: rejected(records), MERGE_PLAN_TABLE: plan_df})
    upserts_df = txn.read(MERGE_PLAN_TABLE).filter(~col("is_stored"))
    if not (upsert_count := upserts_df.count()):
        return

    first_id = _find_free_id_range_start(txn, upsert_count)
    with_ids_df = materialize(
        assign_ids(upserts_df, ["filing_id"], first_id).select(
            "document_id", "file_name", *FIELDS
        )
    )
    replaced_df = skew_join(
        select_document_headers(read_stored_gold_table(txn, DOCUMENTS_TABLE)),
        upserts_df,
        COMPANY_YEAR_KEY,
        "left_semi",
    )
    new_rows_by_table = dict(zip(GOLD_TABLES, build_gold_tables(with_ids_df, run_time)))
    txn.append_all(
        {
            **new_rows_by_table,
            LOADED_RECORDS_TABLE: with_ids_df,
            TOMBSTONES_TABLE: replaced_df.select("document_id"),
        }
    )
    invalidate_derived_outputs(txn)
