"""Outputs for end users and downstream tools: the text report, the JSON dump and the wide export."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgermill.filesystem import Location, literal_path
from ledgermill.operators.company_years import is_four_digit_year, joined_statements
from ledgermill.operators.records import nest_records
from ledgermill.operators.report import (
    report_entries,
    render_report_lines,
    unpivot_report_entries,
)
from ledgermill.schemas import GoldTables
from ledgermill.sinks.store import Transaction, Version

REPORT_ENTRIES_TABLE = "report_entries"
REPORT_TEXT_TABLE = "report"
RESULTS_JSON_TABLE = "results_json"
JOINED_STATEMENTS_TABLE = "joined_statements"


def invalidate_derived_outputs(draft: Transaction) -> None:
    """Unregister the report and the export, which become stale when the gold tables change."""
    for name in (REPORT_ENTRIES_TABLE, REPORT_TEXT_TABLE, JOINED_STATEMENTS_TABLE):
        draft.forget(name)


def replace_report(draft: Transaction, gold: GoldTables) -> None:
    """Write the report as a table and as text. Concatenating the text part files in name order gives the full report."""
    draft.replace(REPORT_ENTRIES_TABLE, report_entries(gold))
    draft.replace(
        REPORT_TEXT_TABLE, render_report_lines(draft.read(REPORT_ENTRIES_TABLE)), "text"
    )


def read_report(version: Version) -> DataFrame:
    """Read the stored report, unpivoted to one row per value."""
    return unpivot_report_entries(version.read(REPORT_ENTRIES_TABLE))


def iter_report_lines(version: Version) -> Iterator[str]:
    """Yield the lines of the text report in order from its part files, for display in a terminal."""
    (folder,) = version.paths(REPORT_TEXT_TABLE)
    for name in sorted(Location(version.spark, folder).child_names()):
        if name.startswith("part-"):
            lines_df = version.spark.read.text(literal_path(f"{folder}/{name}"))
            yield from (row.value for row in lines_df.toLocalIterator())


def replace_results_json(draft: Transaction, records: DataFrame) -> None:
    """Write the records as JSON Lines, nested by section and including null fields."""
    draft.replace(
        RESULTS_JSON_TABLE, nest_records(records), "json", ignoreNullFields=False
    )


def _year_partition_value(fiscal_year: Column) -> Column:
    """Map malformed years to a shared partition, since empty or very long values are unsafe as directory names."""
    return when(is_four_digit_year(fiscal_year), fiscal_year).otherwise("other")


def overwrite_export(draft: Transaction, gold: GoldTables) -> None:
    """Write one wide row per document, partitioned by fiscal year. Large partitions are split into multiple files."""
    wide_df = joined_statements(gold).withColumn(
        "year_folder", _year_partition_value(col("fiscal_year"))
    )
    draft.replace(
        JOINED_STATEMENTS_TABLE,
        wide_df.hint("rebalance", "year_folder"),
        partitionBy="year_folder",
    )


def read_export(version: Version, fiscal_year: str | None = None) -> DataFrame:
    """Read the full export, or a single fiscal year using partition pruning."""
    export_df = version.read(JOINED_STATEMENTS_TABLE)
    if fiscal_year is not None:
        year = lit(fiscal_year)
        export_df = export_df.filter(
            (col("year_folder") == _year_partition_value(year))
            & (col("fiscal_year") == year)
        )
    return export_df.drop("year_folder")
