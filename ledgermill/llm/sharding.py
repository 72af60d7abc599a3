"""Split a corpus into contiguous shards of roughly equal byte size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
)

from ledgermill.llm.corpus import unpack_row_struct
from ledgermill.llm.stages import stored
from ledgermill.operators.ordering import BLOCK_COLUMN, with_block_number

# Capped because a table with one row per shard is broadcast.
MAX_SHARDS = 1 << 20


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for the trailing separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _exclusive_running_sum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(col_name)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Return `docs` with each row's `size`, corpus-wide `byte_offset`, `shard` and `slot` (index within the shard).

    Rows are ordered by `order_by` (nulls first, ties broken by size), and the total byte range is split evenly into
    `num_shards` parts. Each row goes to the shard containing its midpoint, so no shard deviates from the target size by
    more than the largest row. Shards and slots are zero-based, and slots are contiguous. A shard may be empty if there
    are few rows or one exceeds the target size. Tied rows, including duplicates, get adjacent positions in arbitrary
    order. `size` must be positive.

    The sort order is split into at most 8,192 ranges. Only the range totals pass through a single task, and each
    range's running sum is offset by the preceding totals. The rows are shuffled once. `docs` is scanned several times,
    so it should be materialized.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"There must be from 1 to {MAX_SHARDS} shards.")
    sort_keys = [*(f"key_{i}" for i in range(len(order_by))), "size"]
    sized = docs.select(
        *order_by, stored_size() if size is None else size.cast("long"), struct("*")
    ).toDF(*sort_keys, "row")
    rows = with_block_number(sized, (), sort_keys)

    def shard_at(doubled_offset: str) -> Column:
        return expr(
            f"int(cast({doubled_offset} AS decimal(20)) * {num_shards} div (2 * total))"
        )

    totals = rows.groupBy(BLOCK_COLUMN).agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    ranges = totals.select(
        BLOCK_COLUMN,
        "bytes",
        _exclusive_running_sum("bytes", Window.orderBy(BLOCK_COLUMN)).alias(
            "bytes_before"
        ),
        _exclusive_running_sum("rows", Window.orderBy(BLOCK_COLUMN)).alias(
            "rows_before"
        ),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    ranges = stored(ranges)

    def assign_positions(selected_ranges: DataFrame) -> DataFrame:
        range_window = Window.partitionBy(BLOCK_COLUMN).orderBy(sort_keys)
        position_cols = {
            "byte_offset": col("bytes_before")
            + _exclusive_running_sum("size", range_window),
            "row_no": col("rows_before") + row_number().over(range_window) - 1,
        }
        joined = rows.join(broadcast(selected_ranges), BLOCK_COLUMN).withColumns(
            position_cols
        )
        return joined.withColumn("shard", shard_at("2 * byte_offset + size"))

    # A shard starts at a range boundary or inside a range that spans shards. Only those few need row-level positions.
    spans_shards = shard_at("2 * bytes_before") != shard_at(
        "2 * (bytes_before + bytes) - 1"
    )
    single_shard_ranges = ranges.filter(~spans_shards).select(
        shard_at("2 * bytes_before"), "rows_before"
    )
    shard_starts = (
        assign_positions(ranges.filter(spans_shards))
        .select("shard", "row_no")
        .union(single_shard_ranges)
    )
    shard_starts = stored(
        shard_starts.groupBy("shard").agg(F.min("row_no").alias("first_row"))
    )
    columns = {name: col(name) for name in ("size", "byte_offset", "shard")}
    return unpack_row_struct(
        assign_positions(ranges).join(broadcast(shard_starts), "shard"),
        columns | {"slot": expr("row_no - first_row")},
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
