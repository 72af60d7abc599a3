"""Exact summation of doubles, so that means are independent of row order, partitioning and batching.

Floating-point addition rounds at every step: 1e20 + 3000 - 1e20 is 0 or 3000, depending on the order. However, every
finite double is an integer multiple of 2^-1074. Each value is assigned to a *bin* by its exponent and represented as a
62-bit multiple of the bin's unit, and the multiples in each bin are summed as decimals. There are 256 bins, of which
a typical column uses only a few.

A value `x` is encoded as a *term* of three columns: `x_bin`, the multiple `x_sum`, and `x_count`. Terms are summed with
a built-in aggregate, so Spark applies partial aggregation before the shuffle. They can be merged, weighted by integers
and subtracted exactly, for up to 10^19 values. Only the final division of each mean runs in Python, which has
arbitrary-precision integers.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

BIN_BITS = 8
# A double has PRECISION_BITS significant bits, and its smallest positive value is 2^-LEAST_UNIT_BITS.
PRECISION_BITS, LEAST_UNIT_BITS = 53, 1074


def to_sum_term(name: str, value: Column) -> list[Column]:
    """Encode a finite value as bin, sum and count columns. Nulls contribute to neither the sum nor the count."""
    # Leave one spare bit, since the logarithm may round up to the next exponent.
    lowest_bit = log2(F.abs(value)) + (LEAST_UNIT_BITS - PRECISION_BITS)
    bin_index = greatest(floor(lowest_bit / BIN_BITS), lit(0)).cast("int")
    multiple = (value / F.pow(lit(2.0), bin_index * BIN_BITS - LEAST_UNIT_BITS)).cast(
        "long"
    )
    return [
        bin_index.alias(f"{name}_bin"),
        zeroifnull(multiple).cast("decimal(38)").alias(f"{name}_sum"),
        value.isNotNull().cast("long").alias(f"{name}_count"),
    ]


def split_key_and_sum_columns(
    columns: Sequence[str], keys: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the columns of a terms table into grouping columns (`keys` and all bins) and columns to sum."""
    group_columns = [*keys, *(name for name in columns if name.endswith("_bin"))]
    return group_columns, [name for name in columns if name not in group_columns]


def sum_terms(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and the bin columns and sum all other columns, preserving column order."""
    group_columns, sum_columns = split_key_and_sum_columns(terms.columns, keys)
    return (
        terms.groupBy(group_columns)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(terms.columns)
    )


def _mean(terms: list[dict]) -> float | None:
    total = sum(int(term["sum"]) << BIN_BITS * term["bin"] for term in terms)
    count = sum(term["count"] for term in terms)
    return total / (count << LEAST_UNIT_BITS) if count else None


def exact_mean(name: str, condition: Column | None = None) -> Column:
    """Aggregate the output of `sum_terms` to the double nearest the true mean, or null if there are no values."""

    def compute_means(groups: pa.Array) -> pa.Array:
        return pa.array(map(_mean, groups.to_pylist()), pa.float64())

    term = struct(
        *(col(f"{name}_{suffix}").alias(suffix) for suffix in ("bin", "sum", "count"))
    )
    return arrow_udf(compute_means, "double")(
        collect_list(term if condition is None else when(condition, term))
    )
