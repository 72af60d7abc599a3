"""Concept map maintenance: report concept usage and detect unmapped concepts that are renames of mapped ones."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.functions.file_names import filer_code
from ledgermill.functions.numbers import parse_number
from ledgermill.functions.positions import count_distinct_positions, position_word_index
from ledgermill.functions.text import attribute_or_default
from ledgermill.operators.facts import with_periods
from ledgermill.operators.graphs import find_nearest_sources
from ledgermill.operators.skew import lookup_join, skew_join
from ledgermill.schemas import FACT_TAGS, NUMERIC_TAG
from ledgermill.scratch import materialize, materialize_all

# Names that share a figure are always compared pairwise when there are at most this many.
MAX_PAIRWISE_GROUP_SIZE = 16


def concept_usage(elements: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return every used or mapped concept with its field and its element, file and filer counts."""
    usage = (
        elements.filter(col("tag").isin(*FACT_TAGS))
        .groupBy(
            attribute_or_default(col("name")).alias("name"),
            "file_name",
            position_word_index(),
        )
        .agg(count_distinct_positions().alias("elements"))
        .groupBy("name", filer_code(col("file_name")))
        .agg(
            F.sum("elements").alias("elements"),
            count_distinct("file_name").alias("files"),
        )
        .groupBy("name")
        .agg(
            F.sum("elements").alias("elements"),
            F.sum("files").alias("files"),
            count("*").alias("filers"),
        )
    )
    counts = [zeroifnull(name).alias(name) for name in ("elements", "files", "filers")]
    return usage.join(concept_map, "name", "full").select("name", "field", *counts)


def _find_shared_figures(elements: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return one row per `figure` and `name` for figures that a filer reports in multiple files under multiple names.

    `crowd` is the number of names that share the figure. `only_file` is the file in which the name reports the
    figure, or null if there is more than one.
    """
    numeric_facts = (
        elements.filter((col("tag") == NUMERIC_TAG) & col("name").isNotNull())
        .withColumn("number", prevent_filter_pushdown(parse_number(col("text"))))
        .filter(col("number") != 0)
    )
    filer = filer_code(col("file_name")).alias("filer")
    figure = struct(
        filer, "number", "scale", "sign", "period_start", "period_end"
    ).alias("figure")
    occurrences = (
        with_periods(numeric_facts, contexts.filter(isnull("segment")))
        .groupBy(figure, "name")
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    shared_figures = (
        occurrences.groupBy("figure")
        .agg(
            count("*").alias("crowd"),
            (F.min("first_file") != F.max("last_file")).alias("in_several_files"),
        )
        .filter("crowd > 1 AND in_several_files")
    )
    only_file = when(col("first_file") == col("last_file"), col("first_file")).alias(
        "only_file"
    )
    figure_hash = unhex(sha2(to_json("figure"), 256)).alias("figure")
    shared_occurrences = skew_join(occurrences, shared_figures, ["figure"])
    return shared_occurrences.select(
        "figure.filer", "figure.period_end", figure_hash, "name", only_file, "crowd"
    )


def _in_different_files(left_column: str, right_column: str) -> Column:
    """Return whether two names report a figure in different files, given their `only_file` columns."""
    return coalesce(col(left_column) != col(right_column), lit(True))


def _build_links_and_hubs(
    occurrences: DataFrame, max_pairwise_group_size: int
) -> list[DataFrame]:
    """Build the concept graph as direct edges between names plus hubs, which are figure pairs shared by many names.

    Pairing all names of a high-degree figure would be quadratic, as would pairing all figures of a high-degree name.
    Each occurrence is therefore expanded only through its lower-degree endpoint, which still finds every pair of names
    with two figures in common (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985).
    """
    thresholds = occurrences.groupBy("filer", "name").agg(
        greatest(count("*"), lit(max_pairwise_group_size)).alias("allowance")
    )
    with_thresholds = skew_join(occurrences, thresholds, ["filer", "name"])
    is_high_degree = col("crowd") > col("allowance")
    period_end = col("period_end")

    other_names = occurrences.selectExpr(
        "figure", "name AS linked_name", "only_file AS linked_file"
    )
    edges = (
        skew_join(with_thresholds.filter(~is_high_degree), other_names, ["figure"])
        .filter(
            (col("name") != col("linked_name"))
            & _in_different_files("only_file", "linked_file")
        )
        .groupBy(
            "filer",
            least("name", "linked_name").alias("one"),
            greatest("name", "linked_name").alias("two"),
        )
        .agg((F.min(period_end) != F.max(period_end)).alias("in_two_periods"))
        .filter("in_two_periods")
        .selectExpr("filer", "stack(2, one, two, two, one) AS (name, linked_name)")
    )
    second_figure = struct("figure", "period_end", "only_file", "crowd").alias("second")
    hubs = (
        skew_join(
            with_thresholds.filter(is_high_degree),
            occurrences.select("filer", "name", second_figure),
            ["filer", "name"],
        )
        .filter(
            "period_end != second.period_end AND (crowd, figure) > (second.crowd, second.figure)"
        )
        .selectExpr(
            "concat(figure, second.figure) AS hub",
            "name",
            "only_file",
            "second.only_file AS second_file",
        )
    )
    return materialize_all(edges, hubs)


def _propagate_routes_through_hubs(hubs: DataFrame, routes: DataFrame) -> DataFrame:
    """Propagate routes between the members of each hub, keeping only the top five candidates per hub.

    A member cannot use the route of a name that has the same `only_file` for either figure. With at most two
    routes kept per file, this excludes at most four candidates, so its best valid route is always in the top five.
    """
    # A name that reports a figure in multiple files never conflicts, so it gets a file key of its own.
    file_keys = {
        f"{column}_key": array(column, when(isnull(column), col("name")))
        for column in ("only_file", "second_file")
    }
    candidates = (
        skew_join(hubs, routes, ["name"])
        .withColumns(file_keys)
        .groupBy("hub", *file_keys)
    )
    candidates = candidates.agg(F.min(struct("hops", "source_name")).alias("route"))
    for partition_keys, limit in [*(([key], 2) for key in file_keys), ([], 5)]:
        rank = row_number().over(
            Window.partitionBy("hub", *partition_keys).orderBy("route", *file_keys)
        )
        candidates = candidates.withColumn("place", rank).filter(col("place") <= limit)
    candidates = candidates.selectExpr(
        "hub", "route", "only_file_key[0] AS file_one", "second_file_key[0] AS file_two"
    )
    is_linked = _in_different_files("only_file", "file_one") & _in_different_files(
        "second_file", "file_two"
    )
    valid_routes = skew_join(hubs, candidates, ["hub"]).filter(is_linked)
    return valid_routes.selectExpr(
        "name", "route.hops + 1 AS hops", "route.source_name"
    )


def inherit_concept_fields(
    elements: DataFrame,
    contexts: DataFrame,
    concept_map: DataFrame,
    max_pairwise_group_size: int = MAX_PAIRWISE_GROUP_SIZE,
) -> DataFrame:
    """Return the field each renamed concept inherits from its nearest mapped concept, and the distance in `hops`.

    A filer that renames a concept repeats its earlier figures under the new name. Two names are linked if
    different files from one filer report equal figures under them for two or more periods.
    `max_pairwise_group_size` only tunes performance and does not affect the result.
    """
    edges, hubs = _build_links_and_hubs(
        materialize(_find_shared_figures(elements, contexts)), max_pairwise_group_size
    )
    routes = find_nearest_sources(
        concept_map,
        edges,
        "filer",
        None if hubs.isEmpty() else partial(_propagate_routes_through_hubs, hubs),
    )
    source_fields = concept_map.selectExpr("name AS source_name", "field")
    return lookup_join(
        routes.filter("hops > 0"), source_fields, ["source_name"]
    ).select("name", "hops", "source_name", "field")
