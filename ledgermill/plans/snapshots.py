"""Jobs that process income snapshots from earlier runs. The snapshots are never modified."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import snapshots
from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_table


def consolidate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest values for each company and fiscal year across all runs."""
    consolidated = snapshots.consolidate_snapshots(
        read_table(spark, data_dir, "income_snapshots")
    )
    return TableStore(spark, output_dir).publish("consolidated_income", consolidated)


def snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of the values with the range of runs in which it was valid (SCD Type 2)."""
    history = snapshots.snapshot_history(
        read_table(spark, data_dir, "income_snapshots")
    )
    return TableStore(spark, output_dir).publish("income_versions", history)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure extraction drift: the records each run added, removed and changed relative to the previous run."""
    return snapshots.snapshot_drift(read_table(spark, data_dir, "income_snapshots"))
