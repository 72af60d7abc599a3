"""Deduplicate a run's input filings, report superseded entries and parse file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, max_by, sha2, when

from ledgermill.functions.file_names import base_name, filer_code, named_period_end
from ledgermill.operators.skew import skew_join
from ledgermill.scratch import materialize


def compute_entry_metadata(filings: DataFrame) -> DataFrame:
    """Replace each entry's content with its size and checksum, so that file contents are never shuffled."""
    return filings.select(
        "filing_id",
        "path",
        base_name(col("path")).alias("file_name"),
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def _deduplicate_by_file_name(entries: DataFrame, *metadata_columns: str) -> DataFrame:
    return entries.groupBy("file_name").agg(
        F.max("filing_id").alias("filing_id"),
        *[max_by(column, "filing_id").alias(column) for column in metadata_columns],
        F.min("filing_id").alias("first_filing_id"),
        count("*").alias("entries"),
    )


def get_latest_per_file_name(filings: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return the last listed entry for each file name, regardless of its directory.

    The result has the entry's `filing_id` and the requested `metadata_columns` from `compute_entry_metadata`, along
    with the `first_filing_id` and the number of `entries` with that name.
    """
    return _deduplicate_by_file_name(compute_entry_metadata(filings), *metadata_columns)


def superseded_filings(filings: DataFrame) -> DataFrame:
    """Return entries superseded by a later one with the same file name, and whether their contents are identical."""
    entries = materialize(compute_entry_metadata(filings))
    latest_entries = _deduplicate_by_file_name(entries, "path", "sha256").filter(
        col("entries") > 1
    )
    latest_entries = latest_entries.withColumnsRenamed(
        {"filing_id": "winner_id", "path": "winner_path", "sha256": "winner_sha256"}
    )
    same_content = col("sha256").eqNullSafe(col("winner_sha256"))
    return (
        skew_join(entries, latest_entries, ["file_name"])
        .filter(col("filing_id") != col("winner_id"))
        .select(
            "filing_id",
            "path",
            "file_name",
            "winner_id",
            "winner_path",
            same_content.alias("same_content"),
        )
    )


def parse_file_names(filings: DataFrame) -> DataFrame:
    """Check each file name against the company-YYYYMMDD.pdf format, and extract the company and date if it matches."""
    entries = compute_entry_metadata(filings).withColumn(
        "period_end", named_period_end(col("file_name"))
    )
    is_valid_name = col("period_end").isNotNull()
    return entries.select(
        "filing_id",
        "file_name",
        is_valid_name.alias("follows_rule"),
        when(is_valid_name, filer_code(col("file_name"))).alias("company"),
        "period_end",
    )
