"""Find the frequent values (heavy hitters) of a column in one pass, using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# A sketch with M counters over N rows has a count error of at most ERROR_FACTOR * N / M.
ERROR_FACTOR = 3.5
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 512


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Return each `value` making up at least `min_share` of the `total` non-null values, with its row count `estimate`.

    Estimates are accurate to within `error` times the total. There are no false negatives, and no value with a share
    below `min_share - 2 * error` is returned.
    """
    threshold = min_share - error
    top_k = math.ceil(1 / (threshold - error))
    num_counters = math.ceil(ERROR_FACTOR / error)
    return (
        df.select(value.alias("value"))
        .dropna()
        .groupBy(spark_partition_id().bitwiseAND(MERGE_GROUPS - 1))
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS summary"),
            count("*").alias("total"),
        )
        # Group by a constant: Spark 4.1 fails on the empty sketch that a global merge creates for each empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(summary, {top_k})) AS (value, estimate)",
            "total",
        )
        .filter(col("estimate") >= threshold * col("total"))
    )
