"""A stored revenue growth table that is updated incrementally when filings arrive late or are amended."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from ledgermill.operators.analyses import (
    FILING_COLUMNS,
    FILING_ORDER,
    COMPANY_PARTITION_KEYS,
    join_statement_documents,
    compute_growth_from_lag,
)
from ledgermill.operators.merging import diff_revenue_growth
from ledgermill.operators.ordering import with_lag
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import INCOME, GoldTables
from ledgermill.scratch import materialize
from ledgermill.sinks.partitioned import PartitionedTable, id_run
from ledgermill.sinks.store import Transaction, TableStore, Version

GROWTH_TABLE = PartitionedTable(
    "revenue_growth", ("statement_id",), id_run("statement_id")
)
# Rows inserted, updated and deleted by the latest update.
GROWTH_CHANGES_TABLE = "revenue_growth_changes"
# Per-company checksum of the statements that the stored growth was computed from.
GROWTH_CHECKSUMS_TABLE = "revenue_growth_checksums"


def compute_pending_changes(
    version: Version, income_df: DataFrame, changed_companies_df: DataFrame
) -> DataFrame:
    """Compute the changes to the stored table, recomputing only the companies in `changed_companies_df`.

    `income_df` holds all income statements, existing and new, joined to their documents.
    """
    companies_df = changed_companies_df.select("company_name").distinct()
    affected_df = skew_join(
        income_df, companies_df, COMPANY_PARTITION_KEYS, "left_semi"
    ).select(*COMPANY_PARTITION_KEYS, *FILING_ORDER, "revenue")
    recomputed_df = compute_growth_from_lag(
        with_lag(
            materialize(affected_df), COMPANY_PARTITION_KEYS, FILING_ORDER, ["revenue"]
        )
    )
    stored_df = (
        GROWTH_TABLE.read(version)
        if GROWTH_TABLE.name in version
        else recomputed_df.filter(lit(False))
    )
    return diff_revenue_growth(
        skew_join(stored_df, companies_df, COMPANY_PARTITION_KEYS, "left_semi"),
        recomputed_df,
    )


def apply_changes(txn: Transaction, changes_df: DataFrame) -> None:
    """Merge changes into the stored table. The operation is idempotent."""
    upserts_df = changes_df.filter("change != 'deleted'").selectExpr(
        *FILING_COLUMNS, "new_percent AS revenue_growth_percent"
    )
    GROWTH_TABLE.upsert(txn, upserts_df, replacing=changes_df)


def update_growth(store: TableStore, gold: GoldTables) -> DataFrame:
    """Update the stored table to match a full recomputation from `gold`, and return the applied changes.

    Checksums identify companies with new, amended or removed statements, since load times can be out of order.
    """
    income_df = join_statement_documents(gold, INCOME)
    checksums_df = income_df.groupBy("company_name").agg(
        bit_xor(xxhash64(*FILING_ORDER, "revenue")).alias("checksum")
    )
    with store.transaction() as txn:
        previous_checksums_df = (
            txn.read(GROWTH_CHECKSUMS_TABLE)
            if GROWTH_CHECKSUMS_TABLE in txn
            else checksums_df.filter(lit(False))
        )
        txn.replace(GROWTH_CHECKSUMS_TABLE, checksums_df)
        changed_companies_df = (
            txn.read(GROWTH_CHECKSUMS_TABLE)
            .union(previous_checksums_df)
            .groupBy(checksums_df.columns)
            .count()
            .filter("count = 1")
        )
        txn.replace(
            GROWTH_CHANGES_TABLE,
            compute_pending_changes(txn, income_df, changed_companies_df),
        )
        apply_changes(txn, txn.read(GROWTH_CHANGES_TABLE))
    return txn.read(GROWTH_CHANGES_TABLE)
