"""Consolidation, history and drift of the full income snapshots written by successive runs.

Runs are numbered in a single small array: each run is a full execution of the load, so the run count grows with
time, not data volume. A window partitioned by record version holds at most one row per run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from ledgermill.functions.numbers import nullify_non_finite
from ledgermill.operators.skew import lookup_join
from ledgermill.schemas import INCOME, UNKNOWN
from ledgermill.scratch import materialize

SNAPSHOT_KEY = ["company", "fiscal_year"]
VERSION_COLUMNS = [*SNAPSHOT_KEY, *INCOME.metrics]


def _filter_valid_keys(snapshots_df: DataFrame) -> DataFrame:
    valid_df = snapshots_df.filter(
        (col("company") != UNKNOWN) & col("fiscal_year").isNotNull()
    )
    return valid_df.select(
        "run_ts", *SNAPSHOT_KEY, *nullify_non_finite(*INCOME.metrics)
    )


def _number_runs(snapshots_df: DataFrame) -> DataFrame:
    """Return each run with its sequence number and the timestamps of the previous and next runs."""
    sorted_runs_df = snapshots_df.agg(sort_array(collect_set("run_ts")).alias("runs"))
    numbered_df = sorted_runs_df.select(
        "runs", posexplode("runs").alias("run_no", "run_ts")
    )
    adjacent_run_exprs = (
        "get(runs, run_no - 1) AS previous_run",
        "get(runs, run_no + 1) AS next_run",
    )
    return materialize(numbered_df.selectExpr("run_ts", "run_no", *adjacent_run_exprs))


def consolidate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest metrics for each company-year, breaking ties within a run by the greatest metric values."""
    latest_run_ts = snapshots_df.select(F.max("run_ts")).scalar()
    grouped = _filter_valid_keys(snapshots_df).groupBy(SNAPSHOT_KEY)
    aggregated_df = grouped.agg(
        F.max(struct("run_ts", *INCOME.metrics)).alias("last"),
        F.min("run_ts").alias("first_run"),
        size(collect_set("run_ts")).cast("bigint").alias("runs"),
    )
    return aggregated_df.select(
        *SNAPSHOT_KEY,
        *[f"last.{metric}" for metric in INCOME.metrics],
        "first_run",
        col("last.run_ts").alias("last_run"),
        "runs",
        (col("last.run_ts") == latest_run_ts).alias("in_latest_run"),
    )


def snapshot_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and range of consecutive runs containing it.

    `valid_to` is the first run without the version, or null if the version is current.
    """
    version_runs_df = lookup_join(
        _filter_valid_keys(snapshots_df).distinct(),
        _number_runs(snapshots_df),
        ["run_ts"],
    )
    # Gaps and islands: the run number minus the row number is constant across consecutive runs.
    island_id = col("run_no") - row_number().over(
        Window.partitionBy(VERSION_COLUMNS).orderBy("run_no")
    )
    return (
        version_runs_df.withColumn("stretch", island_id)
        .groupBy(*VERSION_COLUMNS, "stretch")
        .agg(
            F.min("run_ts").alias("valid_from"),
            max_by("next_run", "run_no").alias("valid_to"),
            count("*").alias("runs"),
        )
        .drop("stretch")
    )


def snapshot_drift(snapshots_df: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged company-years for each run after the first."""
    runs_df = _number_runs(snapshots_df)
    # Each row is compared twice: as the new side for its own run, and as the old side for the next run.
    exploded_df = (
        lookup_join(_filter_valid_keys(snapshots_df), runs_df, ["run_ts"])
        .select(
            *VERSION_COLUMNS,
            posexplode(array("run_ts", "next_run")).alias("age", "run_ts"),
        )
        .filter(col("run_ts").isNotNull())
    )
    version_flags_df = exploded_df.groupBy("run_ts", *VERSION_COLUMNS).agg(
        bool_or(col("age") == 0).alias("new"), bool_or(col("age") == 1).alias("old")
    )
    in_new = col("new")
    in_old = col("old")
    is_same = col("same")
    key_flags_df = version_flags_df.groupBy("run_ts", *SNAPSHOT_KEY).agg(
        bool_and(in_new & in_old).alias("same"),
        bool_or(in_new).alias("new"),
        bool_or(in_old).alias("old"),
    )
    change_types = {
        "added": ~in_old,
        "removed": ~in_new,
        "changed": in_new & in_old & ~is_same,
        "unchanged": is_same,
    }
    counts_df = key_flags_df.groupBy("run_ts").agg(
        *[count_if(condition).alias(name) for name, condition in change_types.items()]
    )
    drift_df = runs_df.filter(col("previous_run").isNotNull()).join(
        counts_df, "run_ts", "left"
    )
    return drift_df.select(
        "run_ts",
        "previous_run",
        *[zeroifnull(name).alias(name) for name in change_types],
    )
