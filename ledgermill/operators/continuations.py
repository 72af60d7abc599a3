"""Reassemble text facts that a filing splits across a chain of continuation elements.

Chains are traversed using positions only, and the text is joined back at the end. Files with few links (nearly all
of them) are traversed sequentially in a single step. Links of larger files stay distributed and are traversed by
pointer doubling, which takes about log2(longest chain length) iterations.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgermill.functions.text import attribute_or_default, strip_text
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import CONTINUATION_TAG, TEXT_TAG
from ledgermill.scratch import materialize

ELEMENT_KEY = ["file_name", "position"]
MAX_WALKED_LINKS = 2048


def _link_text_fragments(elements: DataFrame) -> DataFrame:
    """Return text facts and continuations, each with the position of its `next` fragment, if any."""
    is_continuation = col("tag") == CONTINUATION_TAG
    targets = (
        elements.filter(is_continuation)
        .groupBy("file_name", col("element_id").alias("continued_at"))
        .agg(F.min("position").alias("next"))
    )
    fragments = elements.filter(is_continuation | (col("tag") == TEXT_TAG)).select(
        *ELEMENT_KEY,
        "continued_at",
        (~is_continuation).alias("is_head"),
        attribute_or_default(col("name")).alias("name"),
        nullif(strip_text(col("text")), lit("")).alias("text"),
    )
    return skew_join(
        fragments.distinct(), targets, ["file_name", "continued_at"], "left"
    )


def _build_chains(links: list[dict]) -> list[list[int]]:
    next_by_position = {link["position"]: link["next"] for link in links}
    chains = []
    for position in (link["position"] for link in links if link["is_head"]):
        visited = {}
        while position is not None and position not in visited:
            visited[position] = None
            position = next_by_position.get(position)
        chains.append(list(visited))
    return chains


def _traverse_sequentially(links: DataFrame) -> DataFrame:
    def build_chains_per_file(files: pa.Array) -> pa.Array:
        return pa.array(
            [_build_chains(file.as_py()) for file in files],
            pa.list_(pa.list_(pa.int32())),
        )

    links_by_file = links.groupBy("file_name").agg(
        collect_list(struct("position", "next", "is_head")).alias("links")
    )
    chain = explode(
        arrow_udf(build_chains_per_file, "array<array<int>>")("links")
    ).alias("chain")
    chains = links_by_file.select("file_name", chain).withColumn(
        "head", col("chain")[0]
    )
    return chains.select(
        "file_name", "head", posexplode("chain").alias("step", "position")
    )


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Traverse chains by pointer doubling.

    After iteration k, `visited` holds the first 2^k steps of each chain and `pointers` points 2^k steps ahead.
    """
    visited = links.filter("is_head").selectExpr(
        "file_name", "position AS head", "position", "0 AS step"
    )
    pointers = links.select(*ELEMENT_KEY, "next")
    visited_count = visited.count()
    for iteration in count():
        advanced = skew_join(visited, pointers, ELEMENT_KEY).select(
            "file_name", "head", "next", col("step") + 2**iteration
        )
        by_fragment = visited.union(advanced).groupBy("file_name", "head", "position")
        visited = materialize(by_fragment.agg(F.min("step").alias("step")))
        visited_count, previous_count = visited.count(), visited_count
        if visited_count == previous_count:
            return visited
        doubled = skew_join(
            pointers.toDF("file_name", "start", "position"), pointers, ELEMENT_KEY
        )
        pointers = materialize(
            doubled.selectExpr("file_name", "start AS position", "next")
        )


def _traverse_chains(fragments: DataFrame, max_walked_links: int) -> DataFrame:
    """Return the `position` at each `step` of the chain from each `head`. A chain visits each fragment at most once."""
    links = fragments.filter(col("next").isNotNull()).select(
        *ELEMENT_KEY, "next", "is_head"
    )
    large_files = (
        links.groupBy("file_name").count().filter(col("count") > max_walked_links)
    )
    if large_files.isEmpty():
        return _traverse_sequentially(links)
    small_file_links = skew_join(links, large_files, ["file_name"], "left_anti")
    large_file_links = materialize(
        skew_join(links, large_files, ["file_name"], "left_semi")
    )
    return _traverse_sequentially(small_file_links).unionByName(
        _traverse_by_pointer_doubling(large_file_links)
    )


def continued_text_facts(
    elements: DataFrame, max_walked_links: int = MAX_WALKED_LINKS
) -> DataFrame:
    """Return each text fact with its full text, fragment count and chain end state (complete, broken or loop)."""
    fragments = materialize(_link_text_fragments(elements))
    is_standalone = col("is_head") & isnull("next")
    standalone = fragments.filter(is_standalone).withColumns(
        {"head": col("position"), "step": lit(0)}
    )
    chained = skew_join(
        _traverse_chains(fragments, max_walked_links),
        fragments.filter(~is_standalone),
        ELEMENT_KEY,
    )

    end_state = (
        when(isnull("continued_at"), "complete")
        .when(isnull("next"), "broken")
        .otherwise("loop")
    )
    ordered_texts = sort_array(collect_list(struct("step", "text")))["text"]
    return (
        chained.unionByName(standalone)
        .groupBy("file_name", col("head").alias("position"))
        .agg(
            min_by("name", "step").alias("name"),
            F.count("*").cast("int").alias("pieces"),
            max_by(end_state, "step").alias("end_state"),
            array_join(ordered_texts, " ").alias("full_text"),
        )
    )
