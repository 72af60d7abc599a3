"""Algorithms for graphs of any diameter: connected components and multi-source shortest paths.

Advancing one edge per Spark job would take as many jobs as the longest path has edges. Instead, in each iteration
tasks traverse edges as far as they can within one Arrow batch, and a shuffle then merges the per-batch results. No
task ever holds more than one batch, and the results do not depend on how the edges are batched.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from ledgermill.operators.skew import skew_join
from ledgermill.scratch import materialize

PLAIN_PASSES = 3


def _partition_links_by_key(links: DataFrame, key: str) -> DataFrame:
    """Co-locate links with the same key, unless the key is so skewed that its partition must be split."""
    return links.hint("rebalance", key).sortWithinPartitions(key)


def _find_leaders_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, with nodes as (hash, name) tuples. The lowest-hash node is the leader of its set."""

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for batch in batches:
        parents, node_type = {}, batch["left"].type
        for left_hash, left, right_hash, right in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                [find_root((left_hash, left)), find_root((right_hash, right))]
            )
            parents[max_root] = min_root
        row_type = pa.struct(
            [("node", node_type), ("lot", pa.int64()), ("leader", node_type)]
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array([(node[1], *find_root(node)) for node in parents], row_type)
        )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["left"].dataType.simpleString()
    symmetric_edges = _partition_links_by_key(
        edges.union(edges.select("right", "left")), "left"
    )
    hashed_edges = symmetric_edges.select(
        xxhash64("left", lit(seed)), "left", xxhash64("right", lit(seed)), "right"
    )
    candidates = hashed_edges.mapInArrow(
        _find_leaders_per_batch, f"node {node_type}, lot bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("lot", "leader"))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = (
            skew_join(edges, leaders.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    cross_edges = edges.filter(col("left") != col("right"))
    return cross_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two columns of `edges` with a `leader` that uniquely identifies its component.

    Each iteration assigns every node to its lowest-hash candidate leader and contracts the edges onto the leaders. The
    hash is reseeded each time, so even a long chain shrinks by a constant factor and converges in O(log n) iterations.
    """
    edges = materialize(edges.toDF("left", "right"))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize(_choose_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = skew_join(
            leaders, components.toDF("leader", "final"), ["leader"], "left"
        )
        components = joined.select("node", coalesce("final", "leader").alias("leader"))
    return components


def _find_shortest_paths_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm on each batch, starting from the nodes that already have a path."""
    for batch in batches:
        neighbors = defaultdict(list)
        queue = []
        paths = {}
        for link in batch.to_pylist():
            neighbors[link["name"]].append(link["linked_name"])
            if link["hops"] is not None:
                heapq.heappush(queue, (link["hops"], link["source_name"], link["name"]))
        while queue:
            hops, source_name, name = heapq.heappop(queue)
            if name not in paths:
                paths[name] = {"name": name, "hops": hops, "source_name": source_name}
                for linked_name in neighbors[name]:
                    heapq.heappush(queue, (hops + 1, source_name, linked_name))
        yield pa.RecordBatch.from_pylist(
            list(paths.values()), batch.select(["name", "hops", "source_name"]).schema
        )


def _init_walks(links: DataFrame) -> DataFrame:
    """Convert each link to a walk from `name` via `first_step` to `end`, with a `next_step` that does not backtrack."""
    links = links.selectExpr("name", "linked_name AS end").distinct()
    neighbor_bounds = links.groupBy(col("name").alias("from")).agg(
        F.min("end").alias("least"), F.max("end").alias("greatest")
    )
    walks = skew_join(
        links, neighbor_bounds.withColumnRenamed("from", "end"), ["end"], "left"
    )
    next_step = "nullif(if(least = name, greatest, least), name) AS next_step"
    return walks.selectExpr(
        "name", "end AS first_step", "end", next_step, "1 AS length"
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with the one that continues from its end. The number of walks never exceeds the number of links."""
    next_walks = walks.selectExpr(
        "name AS end", "first_step AS next_step", "struct(end, next_step) AS further"
    )
    joined = skew_join(walks, next_walks, ["end", "next_step"])
    return joined.selectExpr(
        "name", "first_step", "further.*", "try_multiply(length, 2) AS length"
    ).dropna(subset="length")


def find_nearest_sources(
    sources: DataFrame,
    links: DataFrame,
    partition_key: str,
    expand_implicit_links: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return every `name` reachable from a source, with its minimum `hops` and the smallest `source_name` at that distance.

    `links` are directed from `name` to `linked_name`; those with the same `partition_key` value should tend to form chains.
    `expand_implicit_links` covers links too numerous to materialize: given paths, it returns them extended by one such link.

    Iterates until no path improves, reprocessing only the link groups that contain an improved path. If a few iterations
    are not enough, paths are also extended along shortcuts that double in length each iteration, so a chain converges
    in O(log n) iterations. Every shortcut is a real walk, so it never underestimates the hop count.
    """
    paths = improved_paths = sources.selectExpr(
        "name", "0 AS hops", "name AS source_name"
    )
    active_links, shortcuts = links, []
    for iteration in count(1):
        links_with_paths = _partition_links_by_key(
            skew_join(active_links, paths, ["name"], "left"), partition_key
        )
        candidates = links_with_paths.mapInArrow(
            _find_shortest_paths_per_batch, "name string, hops int, source_name string"
        )
        if expand_implicit_links:
            candidates = candidates.unionByName(expand_implicit_links(improved_paths))
        if shortcuts:
            shortcut_paths = skew_join(
                reduce(DataFrame.union, shortcuts), paths, ["name"]
            )
            candidates = candidates.union(
                shortcut_paths.selectExpr(
                    "end", "try_add(hops, length)", "source_name"
                ).dropna()
            )
        all_paths = paths.withColumn("is_new", lit(False)).union(
            candidates.withColumn("is_new", lit(True))
        )
        best_paths = all_paths.groupBy("name").agg(
            F.min(struct("hops", "source_name", "is_new")).alias("route")
        )
        best_paths = materialize(best_paths.select("name", "route.*"))
        paths = best_paths.drop("is_new")
        improved_paths = best_paths.filter("is_new").drop("is_new")
        if improved_paths.isEmpty():
            return paths
        affected_keys = (
            skew_join(links, improved_paths, ["name"], "left_semi")
            .select(partition_key)
            .distinct()
        )
        active_links = skew_join(links, affected_keys, [partition_key], "left_semi")
        if iteration >= PLAIN_PASSES:
            shortcuts.append(
                materialize(
                    _double_walks(
                        shortcuts[-1] if shortcuts else materialize(_init_walks(links))
                    )
                )
            )
