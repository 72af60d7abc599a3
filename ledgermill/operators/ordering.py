"""Skew-resistant window calculations over groups that may be too large for one task.

A window function sends each group to a single task, and here one group can hold much of a table: all failed
extractions share one company name, and a fiscal year contains every company. Large groups are therefore
range-partitioned into blocks at boundaries taken from a small sample, and windows run per block. Small groups are
not split. The sample only affects how the work is distributed, never the results.
"""

import json
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from ledgermill.scratch import materialize
from ledgermill.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"

# Blocks are hash-partitioned, so using several per shuffle partition balances the partition sizes.
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 8192
SAMPLED_ROWS_PER_BLOCK = 16
MAX_SAMPLE_FRACTION = 1 / 16
# Rows with longer keys are proportionally downsampled, which bounds the sample size in bytes as well as in rows.
TYPICAL_KEY_BYTES = 256


def sample_boundary_candidates(df: DataFrame) -> DataFrame:
    """Sample candidate block boundaries. The count scales with shuffle partitions, not data size, up to about 130,000."""
    target_size = (
        min(get_shuffle_partitions(df.sparkSession) * BLOCKS_PER_PARTITION, MAX_BLOCKS)
        * SAMPLED_ROWS_PER_BLOCK
    )
    return df.sample(min(target_size / max(df.count(), 1), MAX_SAMPLE_FRACTION), seed=0)


def _compute_block_boundaries(
    sample_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> Column:
    """Return a constant, sorted array of the sampled rows that end a block, as structs of `key` and `value_cols`."""
    key_expr = (
        f"struct({', '.join(f'`{name}`' for name in (*group_cols, *order_cols))})"
    )
    sample_df = sample_df.filter(
        f"pmod(xxhash64({key_expr}), octet_length(string({key_expr}))) < {TYPICAL_KEY_BYTES}"
    )
    collected_df = sample_df.agg(
        sort_array(collect_list(struct(expr(key_expr).alias("key"), *value_cols)))
    )
    sorted_rows = json.loads(collected_df.select(to_json(collected_df[0])).first()[0])
    step, boundaries = SAMPLED_ROWS_PER_BLOCK, []
    for _, group_rows in groupby(
        sorted_rows, lambda row: [row["key"].get(name) for name in group_cols]
    ):
        boundaries += list(group_rows)[step - 1 : -step : step]
    return from_json(lit(json.dumps(boundaries)), collected_df.schema[0].dataType)


def _find_block_number(
    boundaries: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Count the boundaries that sort strictly before the current row, using binary search."""
    key = struct(*group_cols, *order_cols)
    strides = expr(
        f"transform(sequence({MAX_BLOCKS.bit_length() - 1}, 0), bit -> shiftleft(1, bit))"
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(boundaries, next_index)["key"] < key, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_block_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `BLOCK_COLUMN`, which increases with `order_cols`. If a group is split, each block has at least 16 rows."""
    return df.withColumn(
        BLOCK_COLUMN,
        _find_block_number(
            _compute_block_boundaries(
                sample_boundary_candidates(df), group_cols, order_cols
            ),
            group_cols,
            order_cols,
        ),
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Add `previous_<column>` for each value column: its value in the group's preceding row. Uses one shuffle.

    `order_cols` must be unique within a group. If `group_cols` is empty, all rows form one group. The row preceding
    a block is the boundary row, whose values are already known, so no second pass across blocks is needed. Pass
    `sample_df` if rows can be sampled more cheaply than by computing all of `df`.
    """
    boundaries = _compute_block_boundaries(
        sample_boundary_candidates(df) if sample_df is None else sample_df,
        group_cols,
        order_cols,
        value_cols,
    )
    block_window = Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy(*order_cols)
    previous_boundary = get(boundaries, col(BLOCK_COLUMN) - 1)
    follows_boundary = row_number().over(block_window) == 1
    for name in group_cols:
        follows_boundary &= previous_boundary["key"][name].eqNullSafe(col(name))
    lag_columns = {
        f"previous_{name}": when(follows_boundary, previous_boundary[name]).otherwise(
            lag(name).over(block_window)
        )
        for name in value_cols
    }
    return (
        df.withColumn(
            BLOCK_COLUMN, _find_block_number(boundaries, group_cols, order_cols)
        )
        .withColumns(lag_columns)
        .drop(BLOCK_COLUMN)
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a consecutive global row number that starts at `first`, ordered by `order_cols`, which must be unique.

    Only the block sizes are collected to the driver. `df` is scanned several times, so it should be materialized.
    """
    blocked_df = with_block_number(df, (), order_cols)
    block_sizes = dict(blocked_df.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=first,
    )
    offsets_array = from_json(lit(json.dumps(list(offsets))), "array<bigint>")
    index_in_block = (
        row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order_cols)) - 1
    )
    return blocked_df.withColumn(
        output_col, get(offsets_array, BLOCK_COLUMN) + index_in_block
    ).drop(BLOCK_COLUMN)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows. `group_cols` must be non-null and `order_cols` unique.

    Only a group's block totals go to a single task. `df` is scanned several times, so it should be materialized.
    """
    blocked_df = with_block_number(df, group_cols, order_cols)
    block_keys = [*group_cols, BLOCK_COLUMN]

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    block_totals_df = blocked_df.groupBy(block_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = block_totals_df.select(
        *block_keys,
        sum_preceding(Window.partitionBy(*group_cols).orderBy(BLOCK_COLUMN)).alias(
            "_start"
        ),
    )
    joined_df = blocked_df.withColumn(
        output_col, sum_preceding(Window.partitionBy(block_keys).orderBy(*order_cols))
    ).join(offsets_df, block_keys)
    return joined_df.select(
        *df.columns, (col("_start") + col(output_col)).alias(output_col)
    )


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct value in a group, count the rows `tied` at it, sorted `before` it, and in the group in `total`."""
    blocked_df = with_block_number(
        materialize(df.groupBy(*group_cols, value_col).agg(count("*").alias("tied"))),
        group_cols,
        [value_col],
    )
    block_keys = [*group_cols, BLOCK_COLUMN]
    group_window = Window.partitionBy(*group_cols)

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("tied").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("tied")

    block_sizes_df = blocked_df.groupBy(block_keys).agg(F.sum("tied").alias("tied"))
    offsets_df = block_sizes_df.select(
        *block_keys,
        count_preceding(group_window.orderBy(BLOCK_COLUMN)).alias("offset"),
        F.sum("tied").over(group_window).alias("total"),
    )
    joined_df = blocked_df.withColumn(
        "within", count_preceding(Window.partitionBy(block_keys).orderBy(value_col))
    ).join(offsets_df, block_keys, "left")
    return joined_df.select(
        *group_cols,
        value_col,
        "tied",
        (col("offset") + col("within")).alias("before"),
        "total",
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of `compute_value_ranks` to the exact value at a 1-based ascending `rank`."""
    return F.max(when(col("before") < rank, col(value_col)))
