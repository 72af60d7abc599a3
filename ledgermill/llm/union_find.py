"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    min_by,
    sort_array,
    transform,
    when,
    xxhash64,
)

from ledgermill.llm.stages import (
    materialize_and_count,
    materialize_lookup,
    stores_result,
)
from ledgermill.operators.skew import skew_join

# Graphs with at most this many edges are solved in a single row. That takes quadratic time, but is still faster
# than the distributed passes it replaces.
MAX_SINGLE_TASK_EDGES = 2_000


def _hook_to_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the root with the lowest seeded hash among itself and its neighbours."""

    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    min_endpoint = when(hash_node("left") < hash_node("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("root")
    )
    return candidates.groupBy("node").agg(
        min_by("root", hash_node("root")).alias("root")
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of the node in `node_col`. A node missing from `roots` is its own root."""
    joined = skew_join(df, roots.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = with_root(edges, roots, endpoint, endpoint)
    cross_edges = edges.filter(col("left") != col("right"))
    return cross_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Map each node of a small graph to the minimum node of its component, merging sets one edge at a time."""
    graph = edges.agg(collect_list(array("left", "right")).alias("edges"))
    graph = graph.withColumn("nodes", array_distinct(flatten("edges")))

    def union_sets(roots: Column, edge: Column) -> Column:
        def relabel(root_pair: Column) -> Column:
            return transform(
                roots,
                lambda root: when(root == root_pair[1], root_pair[0]).otherwise(root),
            )

        endpoint_roots = transform(
            edge, lambda node: roots[array_position("nodes", node) - 1]
        )
        return transform(array(sort_array(endpoint_roots)), relabel)[0]

    root_by_node = map_from_arrays("nodes", aggregate("edges", "nodes", union_sets))
    return graph.select(explode(root_by_node).alias("node", "root"))


@stores_result
def union_find(links: DataFrame, few_edges: int = MAX_SINGLE_TASK_EDGES) -> DataFrame:
    """Return each `node` in the two BIGINT columns of `links` with the `root` identifying its connected component.

    A root is a node of its component. Each pass hooks every node to a neighbour and contracts the edges between the
    resulting sets; paths through all passes are compressed at the end. Each pass uses a new hash seed, so a chain
    takes logarithmically many passes. Hooking is an aggregation, so a high-degree node does not become a hot key.
    Once at most `few_edges` edges remain, they are merged in one step, which does not affect the components.
    """
    (edges, num_edges), root_mappings = (
        materialize_and_count(links.toDF("left", "right")),
        [],
    )
    while num_edges > few_edges:
        root_mappings.append(
            materialize_lookup(_hook_to_min_neighbour(edges, len(root_mappings)))
        )
        edges, num_edges = materialize_and_count(
            _contract_edges(edges, root_mappings[-1])
        )
    if num_edges:
        root_mappings.append(materialize_lookup(_run_union_find(edges)))
    roots = root_mappings[0] if root_mappings else edges.toDF("node", "root")
    for mapping in root_mappings[1:]:
        roots = with_root(roots, mapping, "root", "root")
    return roots.select("node", "root")
