"""Approximate statistics from mergeable, bounded-size sketches, computed in one pass with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    xxhash64,
)

from ledgermill.functions.numbers import percent_of
from ledgermill.functions.times import utc_day
from ledgermill.operators.analyses import join_statement_documents
from ledgermill.operators.frequent import find_frequent_values
from ledgermill.schemas import INCOME, GoldTables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers keep a HyperLogLog sketch within 16 KB, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def approx_margin_quantiles(
    gold: GoldTables, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate net margin percentiles per fiscal year, over all filings with positive revenue."""
    income_df = join_statement_documents(gold, INCOME)
    valid_df = income_df.filter((col("revenue") > 0) & col("net_income").isNotNull())
    margin = percent_of(col("net_income"), col("revenue"))
    probabilities = [percentile / 100 for percentile in percentiles]
    per_year_df = valid_df.groupBy("fiscal_year").agg(
        count("*").alias("filings"),
        percentile_approx(margin, probabilities, QUANTILE_ACCURACY).alias("margins"),
    )
    exploded_margins = explode(
        map_from_arrays(lit(list(percentiles)), "margins")
    ).alias("percentile", "net_margin_percent")
    return per_year_df.select("*", exploded_margins).select(
        "fiscal_year", "percentile", "filings", "net_margin_percent"
    )


def daily_concept_summaries(elements: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the `files` that used each concept on each UTC day."""
    # Hash the file name first, because the sketch ignores empty strings.
    files_sketch = hll_sketch_agg(xxhash64("file_name"), HLL_LOG_REGISTERS).alias(
        "files"
    )
    named_df = elements.filter(col("name").isNotNull())
    return named_df.groupBy("name", utc_day(col("received_at")).alias("day")).agg(
        files_sketch
    )


def estimate_filings_per_concept(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate the distinct files per concept. Accepts any days, and multiple sketches per day."""
    return sketches.groupBy("name").agg(
        size(collect_set("day")).cast("bigint").alias("days"),
        hll_sketch_estimate(hll_union_agg("files")).alias("approx_files"),
    )


def approx_frequent_concepts(
    elements: DataFrame, min_support: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return the concepts that make up at least `min_support` of all elements, with counts within `max_error` * total."""
    return find_frequent_values(elements, col("name"), min_support, max_error).toDF(
        "name", "approx_elements", "total_elements"
    )
