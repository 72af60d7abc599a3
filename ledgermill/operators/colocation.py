"""Shuffle-free joins of gold tables that are bucketed by document key.

Each bucket is read by a single task, and Spark can split a hot key only during a shuffle. The tables are therefore
stored in two parts with disjoint documents: a bucketed part, and an unbucketed (`loose`) part for skewed documents and
later appends. Per-document transformations run on each part separately, using the appropriate join strategy.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermill.operators.skew import lookup_join, skew_join
from ledgermill.schemas import DOCUMENT_KEYS, GoldTables

# Takes two DataFrames, the join keys and an optional join type, like `DataFrame.join`.
JoinFunction = Callable[..., DataFrame]

# Documents with more rows than this in any statement table are excluded from bucketing.
MAX_BUCKETED_ROWS = 256


class BucketedGold(GoldTables):
    """Gold tables with bucketed and unbucketed parts. A copy with a table replaced loses them and is joined normally."""

    bucketed: GoldTables | None = None
    loose: GoldTables | None = None

    @classmethod
    def of_parts(
        cls, bucketed: GoldTables, unbucketed: GoldTables | None = None
    ) -> "BucketedGold":
        gold = cls(
            *(map(DataFrame.union, bucketed, unbucketed) if unbucketed else bucketed)
        )
        gold.bucketed, gold.loose = bucketed, unbucketed
        return gold


def apply_per_document(
    gold: GoldTables, transform: Callable[[GoldTables, JoinFunction], DataFrame]
) -> DataFrame:
    """Apply `transform` with the join strategy suited to the layout. It must not combine rows across documents."""
    if not isinstance(gold, BucketedGold) or not gold.bucketed:
        return transform(gold, skew_join)
    bucketed_result = transform(gold.bucketed, DataFrame.join)
    return (
        bucketed_result.unionByName(transform(gold.loose, skew_join))
        if gold.loose
        else bucketed_result
    )


def find_hot_documents(
    gold: GoldTables, max_rows: int = MAX_BUCKETED_ROWS
) -> DataFrame:
    """Return each `document_id` with more than `max_rows` rows in any statement table, including orphaned IDs."""
    counts = (statements.groupBy("document_id").count() for statements in gold[1:])
    return (
        reduce(DataFrame.union, counts)
        .filter(col("count") > max_rows)
        .select("document_id")
        .distinct()
    )


def filter_documents(gold: GoldTables, document_ids: DataFrame, how: str) -> GoldTables:
    """Filter all four tables to keep (`left_semi`) or exclude (`left_anti`) the rows matching `document_ids`."""
    return GoldTables(
        *(
            lookup_join(df, document_ids.toDF(key), [key], how).select(df.columns)
            for df, key in zip(gold, DOCUMENT_KEYS)
        )
    )
