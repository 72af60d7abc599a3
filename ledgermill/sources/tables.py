"""Input table readers. Schemas are explicit, never inferred, so opening a table does not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.filesystem import literal_path
from ledgermill.operators.records import extract_records
from ledgermill.schemas import (
    DOCUMENTS_TABLE,
    GOLD_TABLES,
    INCOME,
    TABLE_SCHEMAS,
    GoldTables,
)
from ledgermill.sinks.gold import read_stored_gold, read_stored_gold_table
from ledgermill.sinks.snapshots import list_snapshot_runs, read_snapshots
from ledgermill.sinks.store import TableStore, Version


def _read_source_table(version: Version, name: str) -> DataFrame:
    if name in GOLD_TABLES and DOCUMENTS_TABLE in version:
        return read_stored_gold_table(version, name)
    if name == "income_snapshots" and list_snapshot_runs(version, INCOME):
        return read_snapshots(version, INCOME)
    if name in version:
        return version.read(name)
    return version.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literal_path(f"{version.root}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a single committed version of `data_dir`, falling back to `<name>.parquet`."""
    version = TableStore(spark, data_dir).current()
    return [_read_source_table(version, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_gold(spark: SparkSession, data_dir: str) -> GoldTables:
    version = TableStore(spark, data_dir).current()
    if DOCUMENTS_TABLE in version:
        return read_stored_gold(version)
    return GoldTables(*(_read_source_table(version, name) for name in GOLD_TABLES))


def read_logged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract validated records for the listed filings from the model message log."""
    return extract_records(
        *read_tables(spark, data_dir, "raw_filings", "model_messages")
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table from the Parquet files that arrive at or under `<name>.parquet`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # Using a glob lets the path be a single file, or a directory that does not exist yet.
    pattern = f"{literal_path(str(data_dir))}/{{{name}.parquet}}"
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(pattern)
