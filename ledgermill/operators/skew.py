"""Join and repartitioning helpers for skewed keys, uneven per-row cost and scans of few input files."""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgermill.operators.frequent import find_frequent_values
from ledgermill.session import get_shuffle_partitions, can_split_skewed_joins

FEW_FILES = 32
MAX_BROADCAST_BYTES = 16 << 20
MAX_HASHED_BYTES_PER_TASK = 64 << 20
MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 16 << 20
# Keys with a smaller share of the rows are never salted, which caps the number of hot keys at 2,000.
MIN_HOT_SHARE = 0.001


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with more rows than an average shuffle partition.

    Eagerly scans the key columns. The predicate may include a few false positives.
    """
    key_hash = F.hash(*keys)
    min_share = max(1 / get_shuffle_partitions(df.sparkSession), MIN_HOT_SHARE)
    return key_hash.isin(
        [
            value
            for value, _, _ in find_frequent_values(
                df, key_hash, min_share, error=min_share / 4
            ).collect()
        ]
    )


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and replicate the matching rows of `other_df` for each salt value.

    Each hot key gets as many salt values as the number of shuffle partitions its rows would fill.
    """
    key_hash = F.hash(*keys)
    num_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    min_share = max(1 / num_partitions, MIN_HOT_SHARE)
    hot_keys = find_frequent_values(
        skewed_df, key_hash, min_share, error=min_share / 4
    ).collect()
    salt_counts = {
        value: math.ceil(num_partitions * estimate / total)
        for value, estimate, total in hot_keys
    }
    salt_count_map = from_json(lit(json.dumps(salt_counts)), "map<string, int>")
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash.cast("string")]
    ).otherwise(1)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return skewed_df.withColumn(
        salt_col, spark_partition_id() % num_salts
    ), other_df.withColumn(salt_col, exploded_salts)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join, splitting hot keys across tasks: on both sides for inner joins, otherwise on the left side only.

    Adaptive query execution (AQE) splits skewed join partitions automatically, but only if both sides come directly
    from a shuffle and no downstream operator relies on their partitioning. It therefore never splits a join between
    a DataFrame and its own aggregate, or a chain of joins on the same key. Adding a temporary join key forces
    dedicated shuffles, so the join can be split anywhere in the plan.

    If the session cannot split skewed joins, hot keys are detected in a separate pass and salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be split.")
    extra_keys = ["_route"]
    if left.isStreaming or can_split_skewed_joins(left.sparkSession):
        left, right = (df.withColumn("_route", F.hash(*keys)) for df in (left, right))
    else:
        left, right = _salt_hot_keys(left, right, keys, "_route")
        if how == "inner":
            extra_keys.append("_second_route")
            right, left = _salt_hot_keys(right, left, keys, "_second_route")
    return left.join(right, [*keys, *extra_keys], how).drop(*extra_keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Inner join on many-to-many keys, where the number of row pairs far exceeds what the input size suggests.

    AQE only detects skew by byte size. This splits each key's cross product into tiles of about `tile_rows` by
    `tile_rows` and distributes them across all tasks. Both sides are read twice, so they should be materialized.
    """

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            ceil(count("*") / tile_rows).alias(f"{bucket_col}s")
        )

    bucket_counts_df = count_buckets(left, "_row").join(
        count_buckets(right, "_column"), list(keys)
    )

    def partition_by_tile(df: DataFrame, bucket_col: str, other_col: str) -> DataFrame:
        bucketed_df = skew_join(df, bucket_counts_df, keys).withColumn(
            bucket_col, pmod(xxhash64(*df.columns), col(f"{bucket_col}s"))
        )
        replicated_df = bucketed_df.withColumn(
            other_col, expr(f"explode(sequence(0, {other_col}s - 1))")
        ).drop("_rows", "_columns")
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_row", "_column"
        )

    joined_df = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return joined_df.drop("_row", "_column")


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    return df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Join a lookup table, broadcasting it only if its measured size is within the broadcast limit.

    Broadcasting avoids shuffling `df` even when the lookup's source has no size statistics. A larger lookup with
    `unique` keys partitions evenly, so if its partitions are small enough, a shuffle hash join avoids sorting `df`.
    """
    size_bytes = _estimate_uncompressed_bytes(lookup_df)
    if size_bytes > MAX_BROADCAST_BYTES:
        use_hash_join = (
            unique
            and size_bytes
            <= MAX_HASHED_BYTES_PER_TASK
            * get_shuffle_partitions(lookup_df.sparkSession)
        )
        return skew_join(
            df,
            lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df,
            keys,
            how,
        )
    return df.join(broadcast(lookup_df), list(keys), how)


def estimate_task_count(df: DataFrame, max_task_bytes: int | None = None) -> int:
    """Return a task count for `df`: one per core, adjusted so that tasks are neither too small nor too large.

    Spark itself sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    """
    size_bytes = _estimate_uncompressed_bytes(df)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_TASK_BYTES + 1,
    )
    return max(parallelism, math.ceil(size_bytes / (max_task_bytes or MAX_TASK_BYTES)))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of very few files before expensive per-row work. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df.inputFiles()) < min(num_cores, FEW_FILES):
        return df
    return df.repartition(num_cores, key)


def repartition_by_cost(
    df: DataFrame, key: str, cost: Column, cost_per_task: int
) -> DataFrame:
    """Repartition small rows, each with a positive integer `cost`, so that all tasks get a similar total cost.

    Rows are bucketed by the hash of `key`, and the cumulative cost across buckets is split into equal ranges: as many
    as `cost_per_task` requires, and at least one per core. No task exceeds its share by more than its costliest row.
    Only per-bucket totals are collected to the driver. `df` is read twice, so it should be materialized.
    """
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    bucketed_df = df.withColumns(
        {"_lane": pmod(F.hash(key), lit(num_buckets)), "_cost": cost.cast("long")}
    )
    bucket_costs = dict(bucketed_df.groupBy("_lane").sum("_cost").collect())
    *offsets, total_cost = accumulate(
        (bucket_costs.get(bucket, 0) for bucket in range(num_buckets)), initial=0
    )
    num_tasks = max(
        math.ceil(total_cost / cost_per_task), spark.sparkContext.defaultParallelism
    )
    cumulative_window = (
        Window.partitionBy("_lane")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_lane")
    midpoint = bucket_offset + F.sum("_cost").over(cumulative_window) - col("_cost") / 2
    assigned_df = bucketed_df.repartitionById(num_buckets, "_lane").withColumn(
        "_task", (midpoint / max(total_cost, 1) * num_tasks).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop(
        "_lane", "_cost", "_task"
    )
