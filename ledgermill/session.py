"""Helpers for creating a Spark session and sharing it between jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect query results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # These three let AQE split skewed join partitions, which saves the jobs an extra pass to detect hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run builds many plans: skip recording a call site per expression, and reuse generated code between them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_BATCH_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("ledgermill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions the session uses for a large shuffle."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_counts = [
        int(value)
        for key in conf_keys
        if (value := spark.conf.get(key) or "").isdigit()
    ]
    return max([spark.sparkContext.defaultParallelism, *partition_counts])


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) will detect and split a skewed join partition.

    In a shuffle of more than 2,000 partitions, Spark by default records only the average size of most blocks,
    so hot keys go undetected.
    """
    get_conf = spark.conf.get
    if any(
        get_conf(f"spark.sql.adaptive.{name}").lower() != "true"
        for name in ("enabled", "skewJoin.enabled")
    ):
        return False
    if float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0:
        return True
    return get_shuffle_partitions(spark) <= int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )


@contextmanager
def short_arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap the Arrow batch size at `rows`. A stream started inside the block keeps the cap afterwards."""
    with _ARROW_BATCH_LOCK:
        previous_limit = int(spark.conf.get(ARROW_BATCH_SETTING))
        spark.conf.set(
            ARROW_BATCH_SETTING, previous_limit if 0 < previous_limit < rows else rows
        )
        try:
            yield
        finally:
            spark.conf.set(ARROW_BATCH_SETTING, previous_limit)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps as concurrent Spark jobs, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
