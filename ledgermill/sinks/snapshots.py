"""Flattened, timestamped snapshots of each run's statements, retained across later refreshes."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermill.functions.times import format_run_stamp
from ledgermill.operators.records import flatten_statement
from ledgermill.schemas import STATEMENTS, StatementSpec, fields_to_ddl
from ledgermill.sinks.store import Transaction, Version


def _snapshot_prefix(statement: StatementSpec) -> str:
    return f"snapshots/{statement.table}/"


def add_snapshots(draft: Transaction, records: DataFrame, run_time: datetime) -> None:
    """Write one snapshot per statement type. A rerun overwrites its own snapshots; empty input is a no-op."""
    if records.isEmpty():
        return
    run_ts = format_run_stamp(run_time)
    snapshots = {
        _snapshot_prefix(statement)
        + run_ts: flatten_statement(records, statement).select(
            lit(run_ts).alias("run_ts"), "*"
        )
        for statement in STATEMENTS
    }
    draft.replace_all(snapshots, compression="snappy")


def list_snapshot_runs(version: Version, statement: StatementSpec) -> list[str]:
    """Return the timestamps of the runs that wrote a snapshot of this statement, oldest first."""
    prefix = _snapshot_prefix(statement)
    return sorted(
        name.removeprefix(prefix) for name in version.tables if name.startswith(prefix)
    )


def read_snapshots(version: Version, statement: StatementSpec) -> DataFrame:
    """Read the snapshots of one statement type across all runs."""
    paths = [
        path
        for run in list_snapshot_runs(version, statement)
        for path in version.paths(_snapshot_prefix(statement) + run)
    ]
    schema = f"run_ts string, company string, fiscal_year string, {fields_to_ddl(statement.metrics)}"
    return version.spark.read.schema(schema).parquet(*paths)


def read_all_snapshots(version: Version) -> DataFrame:
    """Union the snapshots of all statement types. Metrics that don't apply to a row's type are null."""
    dfs = [
        read_snapshots(version, spec).select(lit(spec.table).alias("statement"), "*")
        for spec in STATEMENTS
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
