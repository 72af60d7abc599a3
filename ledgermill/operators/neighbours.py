"""Approximate nearest neighbour search in low dimensions, using shifted Z-order curves.

A Z-order curve sorts points so that most nearby points stay close together. The rest are separated by the curve's
discontinuities, which move when the curve is shifted (Zhang, Li and Jestes, "Efficient parallel kNN joins for large
data in MapReduce", 2012). Each point is compared with a fixed number of candidates per curve, so the cost is linear
regardless of how densely the points cluster, and duplicate coordinates add no extra cost.
"""

import random
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from ledgermill.operators.ordering import with_row_number

Bounds = Mapping[str, tuple[float, float]]

# Length of each curve segment (one window partition), as a multiple of the search radius along the curve.
REACHES_PER_STRETCH = 256


def _z_order(bounds: Bounds, curve_index: int) -> Column:
    """Compute a point's Z-value on one curve by interleaving the bits of its shifted grid coordinates."""
    max_extent = max(high - low for low, high in bounds.values())
    cells_per_axis = 2 ** min(62 // len(bounds), 31)
    rng = random.Random(curve_index)
    axis_exprs = []
    for axis, (name, (low, _)) in enumerate(bounds.items()):
        cell_expr = f"floor(((`{name}` - ({low})) / {max_extent} + {rng.random()}) / 2 * {cells_per_axis})"
        # Parsing binary digits in base 2^d spaces them d bits apart.
        axis_exprs.append(
            f"shiftleft(bigint(conv(bin({cell_expr}), {2 ** len(bounds)}, 10)), {axis})"
        )
    return expr(" + ".join(axis_exprs))


def find_nearest_neighbours(
    points: DataFrame, key: str, bounds: Bounds, wanted: int, curves: int = 6
) -> DataFrame:
    """Return `wanted` rows per `key`, each with a `neighbour`, its exact Euclidean `distance` and a 1-based `rank`.

    `bounds` gives the range of each coordinate column, for up to five columns. Increasing `curves` improves
    recall. `points` is scanned several times, so it should be materialized.
    """
    if len(bounds) > 5:
        raise ValueError("At most five dimensions are supported.")

    def compute_distance(other: Column) -> Column:
        squared_diffs = [
            (other[name] - col(name)) * (other[name] - col(name)) for name in bounds
        ]
        return struct(
            sqrt(sum(squared_diffs)).alias("distance"), other[key].alias("neighbour")
        )

    def take_nearest(distances: Column) -> Column:
        return F.slice(sort_array(distances), 1, wanted).alias("closest")

    z_values = posexplode(
        array(*[_z_order(bounds, curve_index) for curve_index in range(curves)])
    ).alias("curve", "place")
    numbered_df = with_row_number(
        points.select(key, *bounds, z_values), ["curve", "place", key], "step"
    )
    # Replicate points near a segment boundary into the adjacent segment, so results do not depend on the boundaries.
    radius = 2 * wanted
    segment_length = 2 * wanted * REACHES_PER_STRETCH
    segment_ids = expr(
        f"explode(sequence((step - {radius}) div {segment_length}, (step + {radius}) div {segment_length}))"
    )
    search_window = (
        Window.partitionBy("curve", "stretch")
        .orderBy("step")
        .rowsBetween(-radius, radius)
    )
    candidates = F.filter("nearby", lambda other: other[key] != col(key))
    return (
        numbered_df.withColumn("stretch", segment_ids)
        .withColumn("nearby", collect_list(struct(key, *bounds)).over(search_window))
        .filter(f"stretch = step div {segment_length}")
        .select(key, take_nearest(transform(candidates, compute_distance)))
        .groupBy(key)
        .agg(take_nearest(array_distinct(flatten(collect_list("closest")))))
        .select(key, posexplode("closest").alias("index", "found"))
        .select(
            key, (col("index") + 1).alias("rank"), "found.neighbour", "found.distance"
        )
    )
