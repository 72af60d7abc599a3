"""Data quality checks for numeric facts: consistency within and across filings, and values dropped by number parsing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_replace,
    row_number,
    struct,
    when,
)

from ledgermill.functions.file_names import HTML_REPORT_NAME_PATTERN, filer_code
from ledgermill.functions.numbers import is_close, is_plain_number, clean_number_text
from ledgermill.functions.positions import count_distinct_positions, position_word_index
from ledgermill.operators.facts import parse_amounts, with_periods
from ledgermill.operators.skew import has_hot_key, lookup_join, skew_join
from ledgermill.schemas import NUMERIC_TAG

FACT_KEY = ["file_name", "name", "context_ref", "unit_ref"]
PERIOD_COLUMNS = ["period_start", "period_end"]


def _compute_ranges_by_sort(amounts: DataFrame) -> DataFrame:
    """Return the `occurrences` and value range of each fact with more than one distinct value.

    Needs only one shuffle, but all rows of a fact go to a single task.
    """
    ordered_window = Window.partitionBy(*FACT_KEY).orderBy("position")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_range = amounts.withColumns(
        {
            "min_value": F.min("value").over(full_window),
            "max_value": F.max("value").over(full_window),
        }
    )
    multi_valued = with_range.filter(col("min_value") < col("max_value")).withColumns(
        {
            "previous": lag("position").over(ordered_window),
            "number": row_number().over(ordered_window),
        }
    )
    with_counts = multi_valued.withColumn(
        "occurrences", count(nullif("position", "previous")).over(full_window)
    )
    return with_counts.filter(col("number") == 1).select(
        *FACT_KEY, "occurrences", "min_value", "max_value"
    )


def _compute_ranges_by_aggregation(amounts: DataFrame) -> DataFrame:
    """Return the `occurrences` and value range of each fact.

    Needs two shuffles, but distributes the rows of a fact across all tasks.
    """
    return amounts.groupBy(*FACT_KEY).agg(
        count_distinct("position").alias("occurrences"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def inconsistent_facts(elements: DataFrame) -> DataFrame:
    """Return facts with conflicting values for the same concept, context and unit within a filing."""
    numeric_facts = elements.filter(col("tag") == NUMERIC_TAG).dropna(
        subset=["name", "context_ref"]
    )
    is_hot_key = has_hot_key(numeric_facts, FACT_KEY)
    hot_amounts = parse_amounts(numeric_facts.filter(is_hot_key))
    other_amounts = parse_amounts(numeric_facts.filter(~is_hot_key))
    ranges = _compute_ranges_by_sort(other_amounts).unionByName(
        _compute_ranges_by_aggregation(hot_amounts)
    )
    return ranges.filter(~is_close(col("min_value"), col("max_value")))


def restated_amounts(
    elements: DataFrame, contexts: DataFrame, concept_map: DataFrame
) -> DataFrame:
    """Return mapped company-level amounts that differ between a filer's first and last report of the same period."""
    report_elements = elements.filter(col("file_name").rlike(HTML_REPORT_NAME_PATTERN))
    mapped_amounts = parse_amounts(
        lookup_join(report_elements, concept_map, ["name"], "left_semi")
    )
    grouped = with_periods(mapped_amounts, contexts.filter(isnull("segment"))).groupBy(
        filer_code(col("file_name")).alias("filer"), "name", "unit_ref", *PERIOD_COLUMNS
    )
    first_and_last = grouped.agg(
        F.min("file_name").alias("first_file"),
        min_by("value", struct("file_name", "position")).alias("first_value"),
        F.max("file_name").alias("last_file"),
        max_by("value", struct("file_name", -col("position").cast("bigint"))).alias(
            "last_value"
        ),
    )
    return first_and_last.filter(~is_close(col("first_value"), col("last_value")))


def segment_sum_check(
    elements: DataFrame, contexts: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """For each amount reported in total and by segment, check that the segments sum to the total within `tolerance`."""
    group_keys = ["file_name", "name", "unit_ref", *PERIOD_COLUMNS]
    # Most periods have no segments. Filtering them out early keeps their facts out of both shuffles below.
    periods = contexts.withColumn("period", struct("file_name", *PERIOD_COLUMNS))
    segmented_periods = skew_join(
        periods,
        periods.filter(isnotnull("segment")).select("period").distinct(),
        ["period"],
    )
    per_segment = (
        with_periods(
            parse_amounts(elements).filter(col("name").isNotNull()),
            segmented_periods.drop("period"),
        )
        .groupBy(*group_keys, "segment")
        .agg(min_by("value", "position").alias("value"))
    )
    is_total = isnull("segment")
    sums = per_segment.groupBy(group_keys).agg(
        F.max(when(is_total, col("value"))).alias("total"),
        count("segment").alias("segments"),
        F.sum(when(~is_total, col("value"))).alias("segment_sum"),
    )
    is_within_tolerance = F.abs(col("segment_sum") - col("total")) <= tolerance * F.abs(
        "total"
    )
    return sums.filter(col("total").isNotNull() & (col("segments") > 0)).withColumn(
        "adds_up", is_within_tolerance
    )


def dropped_number_audit(elements: DataFrame) -> DataFrame:
    """Count numeric facts that are not plain numbers by text `shape`, e.g. '(1,204.5)' has the shape '(9.9)'."""
    numeric_facts = elements.filter(col("tag") == NUMERIC_TAG)
    position_count = count_distinct_positions().alias("positions")
    element_count = F.sum("positions").alias("elements")
    total = (
        numeric_facts.groupBy("file_name", position_word_index())
        .agg(position_count)
        .select(element_count)
        .scalar()
    )
    text = clean_number_text(coalesce("text", lit("")))
    shape = regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a").alias(
        "shape"
    )
    dropped = (
        numeric_facts.filter(~is_plain_number(text))
        .groupBy(shape, "file_name", position_word_index())
        .agg(position_count)
    )
    counts = dropped.groupBy("shape").agg(
        element_count, count_distinct("file_name").alias("files")
    )
    return counts.withColumn("share", col("elements") / total)
