"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Return the same value wrapped in a generator to block filter pushdown. Use at most once per projection.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse every text
    twice. It does not push filters on a generator's output below the generator.
    """
    return explode(array(expensive_expr))
