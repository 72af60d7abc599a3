"""Select the assets, liabilities and equity that satisfy the accounting equation from a filing's candidate facts.

A filing repeats each concept for prior years and for segments, so its top-ranked facts can mix years. The first
triple with assets = liabilities + equity almost always comes from a single balance sheet.

In most filings the top-ranked facts already balance. For the rest this is the 3SUM problem, which has no known strongly
subquadratic algorithm. To prune the search, each field's amounts are deduplicated, sorted and split into chunks. Only
the chunk triples (tiles) whose ranges could balance are searched, in parallel across tasks. Candidate pairs and triples
of amounts are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.operators.ordering import with_exclusive_prefix_sum
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import BALANCE
from ledgermill.scratch import materialize
from ledgermill.session import get_shuffle_partitions

SIDES = ASSETS, LIABILITIES, EQUITY = BALANCE.metrics
CHUNK_AMOUNTS = 1024
ASSETS_PER_STEP = 32

_CANDIDATES = pa.list_(pa.struct({"precedence": pa.int64(), "amount": pa.float64()}))


def _is_balanced(
    assets: np.ndarray, liabilities: np.ndarray, equity: np.ndarray, tolerance: float
) -> np.ndarray:
    max_magnitude = np.maximum(
        np.maximum(np.abs(assets), np.abs(liabilities)), np.abs(equity)
    )
    return np.abs(assets - liabilities - equity) <= tolerance * max_magnitude


def find_first_balanced_triple(
    assets: np.ndarray, liabilities: np.ndarray, equity: np.ndarray, tolerance: float
) -> tuple[int, int, int] | None:
    """Return the lexicographically smallest indices of three amounts that balance, or None if there are none.

    The equity values that balance a given pair form an interval around assets - liabilities, so only the two
    values adjacent to that difference need to be checked.
    """
    sorted_equity = np.sort(equity)
    with np.errstate(over="ignore"):
        for start in range(0, len(assets), ASSETS_PER_STEP):
            asset_batch = assets[start : start + ASSETS_PER_STEP, None]
            upper_idx = sorted_equity.searchsorted(asset_batch - liabilities)
            can_balance = _is_balanced(
                asset_batch,
                liabilities,
                sorted_equity.take([upper_idx - 1, upper_idx], mode="clip"),
                tolerance,
            )
            if can_balance.any():
                asset_idx, liability_idx = divmod(
                    int(can_balance.any(axis=0).argmax()), len(liabilities)
                )
                equity_idx = int(
                    _is_balanced(
                        asset_batch[asset_idx],
                        liabilities[liability_idx],
                        equity,
                        tolerance,
                    ).argmax()
                )
                return start + asset_idx, liability_idx, equity_idx
    return None


def _find_best_triple_in_tile(tolerance: float) -> Column:
    def search_tiles(
        assets: pa.Array, liabilities: pa.Array, equity: pa.Array
    ) -> pa.Array:
        triples = []
        for tile in zip(assets, liabilities, equity):
            indices = find_first_balanced_triple(
                *(chunk.values.field("amount").to_numpy() for chunk in tile), tolerance
            )
            triples.append(
                indices
                and [chunk.values[index].as_py() for chunk, index in zip(tile, indices)]
            )
        return pa.array(triples, _CANDIDATES)

    return arrow_udf(search_tiles, from_arrow_type(_CANDIDATES))(*SIDES)


def _chunk_candidates(candidates: DataFrame, size: int) -> DataFrame:
    """Chunk each field's candidates in amount order, returning each chunk's range and `members` sorted by precedence."""
    indexed = with_exclusive_prefix_sum(
        candidates.withColumn("one", lit(1)),
        ["file_name", "field"],
        ["amount"],
        "one",
        "place",
    )
    members = sort_array(collect_list(struct("precedence", "amount"))).alias("members")
    by_chunk = indexed.groupBy("file_name", "field", expr(f"place div {size} AS chunk"))
    return materialize(
        by_chunk.agg(
            F.min("amount").alias("low"), F.max("amount").alias("high"), members
        )
    )


def _tiles(chunks: DataFrame, tolerance: float) -> DataFrame:
    """Return the members of each chunk triple in a file whose ranges could balance, repartitioned across all tasks."""
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    ranges = chunks.selectExpr("file_name", "field", "(chunk, low, high) AS a")
    liability_equity_ranges = ranges.groupBy("file_name").agg(
        *(
            expr(f"collect_list(a) FILTER (WHERE field = '{side}') AS {side}")
            for side in (LIABILITIES, EQUITY)
        )
    )
    max_error = (
        f"{tolerance!r}D * greatest(-a.low, a.high, -l.low, l.high, -e.low, e.high)"
    )
    range_predicate = f"e -> a.low - l.high - e.high <= {max_error} AND a.high - l.low - e.low >= -({max_error})"
    tiles = (
        skew_join(
            ranges.where(col("field") == ASSETS), liability_equity_ranges, ["file_name"]
        )
        .repartition(num_partitions, "file_name", "a.chunk")
        .withColumn("l", explode(LIABILITIES))
        .withColumn("e", expr(f"explode(filter({EQUITY}, {range_predicate}))"))
        .selectExpr(
            "file_name",
            *(f"{alias}.chunk AS {side}_chunk" for alias, side in zip("ale", SIDES)),
        )
    )
    keys = tiles.columns
    for side, key in zip(SIDES, keys[1:]):
        members = chunks.where(col("field") == side).selectExpr(
            "file_name", f"chunk AS {key}", f"members AS {side}"
        )
        tiles = skew_join(tiles, members, ["file_name", key])
    return tiles.repartition(num_partitions, *keys)


def choose_balanced_triples(
    candidates: DataFrame, tolerance: float, chunk_amounts: int = CHUNK_AMOUNTS
) -> DataFrame:
    """Return each file's `status` and chosen `triple` from rows of `file_name`, `field`, finite `amount`, `precedence`.

    A triple balances if |assets - liabilities - equity| is at most `tolerance` times the largest of their magnitudes.
    Balanced triples are ranked by the precedence of assets, then liabilities, then equity. The status is `kept` if the
    best one consists of each field's top-ranked candidate, otherwise `changed`. If none balances, each field falls back
    to its top-ranked candidate or null, and the status is `unbalanced`, or `incomplete` if any field is null.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("The tolerance must be at least 0 and below 1.")
    deduplicated = candidates.groupBy("file_name", "field", "amount").agg(
        F.min("precedence").alias("precedence")
    )
    deduplicated = materialize(deduplicated)
    top_candidates = (
        expr(f"min((precedence, amount)) FILTER (WHERE field = '{side}')")
        for side in SIDES
    )
    amounts = assets, liabilities, equity = [
        col("triple")[index]["amount"] for index in range(len(SIDES))
    ]
    is_balanced = F.abs(assets - liabilities - equity) <= tolerance * greatest(
        *map(F.abs, amounts)
    )
    status = (
        when(is_balanced, "kept")
        .when(~is_balanced, "unbalanced")
        .otherwise("incomplete")
    )
    top_triples = (
        deduplicated.groupBy("file_name")
        .agg(array(*top_candidates).alias("triple"))
        .withColumn("status", status)
    )

    unbalanced_candidates = materialize(
        skew_join(
            deduplicated,
            top_triples.where("status = 'unbalanced'"),
            ["file_name"],
            "left_semi",
        )
    )
    tiles = _tiles(
        _chunk_candidates(unbalanced_candidates, chunk_amounts), float(tolerance)
    )
    tile_results = tiles.select(
        "file_name", _find_best_triple_in_tile(tolerance).alias("found")
    )
    return top_triples.join(
        tile_results.groupBy("file_name").agg(F.min("found").alias("found")),
        "file_name",
        "left",
    ).selectExpr(
        "file_name",
        "if(found IS NULL, status, 'changed') AS status",
        "coalesce(found, triple) AS triple",
    )
