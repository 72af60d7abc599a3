"""Compute the changes that upserting a batch of new filings makes to stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from ledgermill.operators.analyses import select_document_headers
from ledgermill.operators.company_years import (
    COMPANY_YEAR_KEY,
    is_whole,
    joined_statements,
    with_latest_statements,
)
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import FIELDS, METRICS, STATEMENTS, GoldTables

_COMPARED_COLUMNS = ("document_type", *METRICS)


def plan_merge(gold: GoldTables, records: DataFrame) -> DataFrame:
    """Return the latest record per company and year, with its `change` type: inserted or replaced.

    `is_stored` is true if the tables already contain exactly this record and no other rows for its key.
    """
    latest_record = max_by(
        struct("filing_id", "file_name", *_COMPARED_COLUMNS), "filing_id"
    ).alias("record")
    batch_df = (
        records.groupBy(COMPANY_YEAR_KEY)
        .agg(latest_record)
        .select(*COMPANY_YEAR_KEY, "record.*")
    )

    matched_df = skew_join(
        select_document_headers(gold.documents), batch_df, COMPANY_YEAR_KEY, "left_semi"
    )
    stored_content = when(
        count("*") == 1, F.max(when(is_whole(), struct(*_COMPARED_COLUMNS)))
    )
    stored_df = (
        with_latest_statements(matched_df, gold, *STATEMENTS)
        .groupBy(COMPANY_YEAR_KEY)
        .agg(lit("replaced").alias("change"), stored_content.alias("stored_content"))
    )
    return batch_df.join(stored_df, COMPANY_YEAR_KEY, "left").select(
        *batch_df.columns,
        coalesce("change", lit("inserted")).alias("change"),
        struct(*_COMPARED_COLUMNS).eqNullSafe(col("stored_content")).alias("is_stored"),
    )


def get_merged_documents(gold: GoldTables, merge_plan: DataFrame) -> DataFrame:
    """Return every document in the merged tables with its twelve fields, labelled inserted, replaced or kept."""
    joined_df = skew_join(
        joined_statements(gold),
        merge_plan.select(*COMPANY_YEAR_KEY, "change"),
        COMPANY_YEAR_KEY,
        "left",
    )
    return joined_df.select(*FIELDS, coalesce("change", lit("kept")).alias("change"))


def diff_revenue_growth(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the statements whose revenue growth was inserted, updated or deleted between two results."""
    struct_expr = "struct(company_name, fiscal_year, revenue_growth_percent AS percent)"
    return (
        old_df.selectExpr("statement_id", f"{struct_expr} AS old")
        .join(
            new_df.selectExpr("statement_id", f"{struct_expr} AS new"),
            "statement_id",
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "statement_id",
            "coalesce(new, old).company_name AS company_name",
            "coalesce(new, old).fiscal_year AS fiscal_year",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change",
            "old.percent AS old_percent",
            "new.percent AS new_percent",
        )
    )
