"""Read and write tables in Spark's native bucketed layout.

Spark gets bucketing metadata only from a catalog entry, and the session catalog may not outlive the session.
The bucket spec is therefore committed with the table, and a temporary external table is registered just long enough
to plan a write or a scan. No metastore is needed, and other readers see plain Parquet files.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgermill.filesystem import Location
from ledgermill.sinks.store import Transaction, Version

MIN_BUCKET_ROWS = 5_000
MAX_BUCKET_ROWS = 4_000_000
# Spark's default limit.
MAX_BUCKETS = 100_000
# File source option that controls whether brackets and asterisks in a path are treated as glob patterns.
_GLOB_PATHS_OPTION = "__globPaths__"


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Choose about one bucket per core, adjusted to avoid tiny or huge buckets. Return 0 if there are no rows."""
    preferred_count = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_BUCKET_ROWS)
    )
    return min(
        max(preferred_count, math.ceil(row_count / MAX_BUCKET_ROWS)), MAX_BUCKETS
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    name = f"spark_catalog.default.ledgermill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_bucketed(
    draft: Transaction, name: str, frame: DataFrame, key: str, buckets: int
) -> None:
    """Overwrite the table with `frame`, bucketed and sorted by `key`, or unbucketed if `buckets` is 0.

    Each task writes one file per bucket it has rows for, so `frame` should be partitioned to match the buckets.
    """
    if not buckets:
        draft.replace(name, frame)
        return
    folder = draft.new_folder(name)
    writer = (
        frame.write.bucketBy(buckets, key).sortBy(key).option(_GLOB_PATHS_OPTION, False)
    )
    with _temp_table_name(draft.spark) as temp_table:
        writer.saveAsTable(
            temp_table,
            "parquet",
            path=Location(draft.spark, f"{draft.root}/{folder}").address(),
        )
    draft.register(name, frame.schema, [folder], bucket_key=key, buckets=buckets)


def is_bucketed(version: Version, name: str) -> bool:
    return "buckets" in version.tables[name]


def read_bucketed(version: Version, name: str) -> DataFrame:
    """Read the rows written by `replace_bucketed` as a bucketed scan, excluding rows appended since."""
    if not is_bucketed(version, name):
        return version.read(name, version.paths(name)[:1])
    metadata = version.tables[name]
    spark = version.spark
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in version.schema(name)
    )
    bucket_spec = "CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS".format_map(
        metadata
    )
    with _temp_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({columns}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) {bucket_spec} LOCATION :path",
            {"path": Location(spark, version.paths(name)[0]).address()},
        )
        return spark.table(temp_table)


def read_table_parts(version: Version, name: str) -> list[DataFrame]:
    """Return a DataFrame of the table's bucketed rows, followed by one of the rows appended since, if any."""
    appended_paths = version.paths(name)[1:]
    return [
        read_bucketed(version, name),
        *([version.read(name, appended_paths)] if appended_paths else []),
    ]
