"""Split long jobs into materialized stages that tolerate executor loss and clean up their intermediate files."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import wraps
from typing import Concatenate

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, java_method, lit

from ledgermill.llm.batches import release_memory
from ledgermill.scratch import materialize, scratch_scope

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 500_000

# Maps each session with active writes to its write count and its original `FREE_SHUFFLES` value.
_WRITES: dict[SparkSession, tuple[int, str]] = {}
_WRITES_LOCK = threading.Lock()


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of `jcmd System.trim_native_heap`, if the JVM supports it."""
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(spark._jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is not public, so it must be called through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )


def _free_driver_memory(spark: SparkSession) -> None:
    """Release memory held by completed stages if more than a third of the driver's maximum heap is in use.

    Their broadcasts are retained until a full GC, and plan compilation memory until the native heap is trimmed.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() - runtime.freeMemory() > runtime.maxMemory() / 3:
        runtime.gc()
        _trim_native_heap(spark)
        release_memory()


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger a full GC on every executor so that its JVM returns unused heap to the OS.

    Otherwise the heap stays at the peak size reached by the largest shuffle, and later Python workers use memory on
    top of that. This runs one short task per core.
    """
    cores = spark.sparkContext.defaultParallelism
    gc_df = spark.range(cores, numPartitions=cores).select(
        java_method(lit("java.lang.System"), lit("gc"))
    )
    gc_df.write.format("noop").mode("append").save()


def starts_lean[**P](
    stage: Callable[Concatenate[SparkSession, P], DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate `stage` to release the executor memory used by earlier stages before it runs."""

    @wraps(stage)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        shrink_executor_heaps(spark)
        return stage(spark, *args, **kwargs)

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so the last concurrent write to finish restores it."""
    with _WRITES_LOCK:
        active_writes, original_value = _WRITES.get(spark) or (
            0,
            spark.conf.get(FREE_SHUFFLES),
        )
        _WRITES[spark] = active_writes + 1, original_value
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _WRITES_LOCK:
            active_writes, original_value = _WRITES.pop(spark)
            if active_writes > 1:
                _WRITES[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(FREE_SHUFFLES, original_value)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared scratch directory and read it back. Its shuffle files are freed immediately."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        # These tables are mostly hashes and text, which do not benefit from dictionary encoding.
        table = materialize(frame, dictionaries=False)
    _free_driver_memory(frame.sparkSession)
    return table


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        stored(frame.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize a lookup table of two fixed-width columns, adding a broadcast hint if it is at most 8 MB."""
    table, row_count = materialize_and_count(frame)
    return broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def stores_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `operator` to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(stored, operator(*args, **kwargs))

    return wrapper
