"""Wide views of the gold tables: one row per document, and one deduplicated row per company and fiscal year."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from ledgermill.functions.numbers import nullify_non_finite
from ledgermill.operators.analyses import select_document_headers
from ledgermill.operators.colocation import apply_per_document
from ledgermill.schemas import FIELDS, STATEMENTS, UNKNOWN, GoldTables, StatementSpec

COMPANY_YEAR_KEY = ["company_name", "fiscal_year"]
ROW_COUNT_COLUMNS = dict(zip(STATEMENTS, ("income_rows", "balance_rows", "cash_rows")))


def is_four_digit_year(fiscal_year: Column) -> Column:
    return fiscal_year.rlike(r"^[0-9]{4}\z")


def with_latest_statements(
    documents: DataFrame, gold: GoldTables, *statements: StatementSpec
) -> DataFrame:
    """Add each document's latest metrics and row count from each of the given statement tables.

    Aggregating a struct uses a sort-based aggregate, and the join reuses its ordering. Each task therefore holds one
    sort per table, whereas aggregating the metrics as separate columns would also require two hash tables.
    """
    for statement in statements:
        latest = max_by(struct(*statement.metrics), "id").alias("newest")
        count_column = ROW_COUNT_COLUMNS[statement]
        per_document = (
            gold.of(statement)
            .groupBy("document_id")
            .agg(latest, count("*").alias(count_column))
        )
        documents = documents.join(
            per_document.select("document_id", "newest.*", count_column),
            "document_id",
            "left",
        )
    return documents.fillna(
        0, [ROW_COUNT_COLUMNS[statement] for statement in statements]
    )


def is_whole() -> Column:
    """Return whether a document from `with_latest_statements` has exactly one row in each statement table."""
    return array(*ROW_COUNT_COLUMNS.values()) == lit([1] * len(ROW_COUNT_COLUMNS))


def joined_statements(gold: GoldTables) -> DataFrame:
    """Return one row per document with all twelve fields, unmodified."""
    wide = apply_per_document(
        gold,
        lambda tables, _: with_latest_statements(
            select_document_headers(tables.documents), tables, *STATEMENTS
        ),
    )
    return wide.select("document_id", *FIELDS)


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the last loaded `document_id` for each known company and valid fiscal year, with an integer `year`."""
    valid_documents = documents.filter(
        (col("company_name") != UNKNOWN) & is_four_digit_year(col("fiscal_year"))
    )
    latest = valid_documents.groupBy(COMPANY_YEAR_KEY).agg(
        F.max("id").alias("document_id")
    )
    return latest.withColumn("year", col("fiscal_year").try_cast("int"))


def company_years(gold: GoldTables, *statements: StatementSpec) -> DataFrame:
    """Return the statements' finite metrics per company and year, excluding superseded filings and failed extractions."""
    metrics = [metric for statement in statements for metric in statement.metrics]
    wide = with_latest_statements(
        get_latest_documents(gold.documents), gold, *statements
    )
    return wide.select(
        *COMPANY_YEAR_KEY, "year", "document_id", *nullify_non_finite(*metrics)
    )


def company_year_window() -> WindowSpec:
    """Return a per-company window ordered by year. With one row per four-digit year, partition size is bounded."""
    return Window.partitionBy("company_name").orderBy("year")


def previous_year_value(value: Column) -> Column:
    """Return the company's value for the previous year, or null if that year is missing."""
    return when(
        lag("year").over(company_year_window()) == col("year") - 1,
        lag(value).over(company_year_window()),
    )


def next_year_value(value: Column) -> Column:
    """Return the company's value for the next year, or null if that year is missing."""
    return when(
        lead("year").over(company_year_window()) == col("year") + 1,
        lead(value).over(company_year_window()),
    )
