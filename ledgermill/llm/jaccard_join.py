"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are globally ordered by ascending frequency. If two sets must share `overlap` shingles, then their prefixes of
`size - overlap + m` shingles share at least `m`. A larger `m` means longer prefixes to join but fewer candidates to
verify, and each document uses the `m` with the lowest estimated cost (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012).

Four optimizations keep the join small without introducing false negatives:

- Documents with identical shingle sets are deduplicated before the join.
- A set is pruned once it is proven to have too many unique shingles (found in no other set) to match another.
- Shingles that occur in exactly the same sets, such as those of a shared passage, are merged into a weighted *bundle*.
- The join skips pairs whose sizes or parity bitmaps prove them too dissimilar.

Words are runs of characters other than ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle
width yields a single shingle of all its words. A text without words has no shingles and matches nothing. Shingles are
compared by 64-bit hashes and sets by 128-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ledgermill.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    to_numpy_rows,
    slice_batch,
    sorted_unique,
)
from ledgermill.llm.corpus import ROW_KEY, select_keyed_texts, with_row_key
from ledgermill.llm.stages import stored, stores_result
from ledgermill.llm.union_find import union_find, with_root
from ledgermill.llm.words import hash_words, build_whitespace_alphabet
from ledgermill.operators.skew import lookup_join, skew_join

SET_KEY = ["set_hash", "set_check"]
# Extra fraction of each set to probe for unique shingles, beyond the `1 - threshold` that a matching set may have.
PROBE_MARGIN = Fraction(1, 8)
# Verifying a pair costs about this many prefix join rows, plus one row per `VERIFY_COST` bundles.
VERIFY_COST = 8
# A set expected to produce more prefix join rows than this is `crowded`, and is first compared with its bundles' hubs.
HOT_KEY_ROWS = 64
PARITY_WORDS = 16
WORD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` words starting at each word, zero-padding at the end."""
    padded = np.append(words, np.zeros(width - 1, np.uint64))
    hashes = words
    for offset in range(1, width):
        hashes = hashes * WORD_HASH_MULTIPLIER + padded[offset : offset + len(words)]
    return mix64(hashes)


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield batch slices without the text column, along with each row's sorted, distinct shingle hashes."""
    alphabet = build_whitespace_alphabet()
    for batch in batches:
        for rows in slice_batch(batch, "text"):
            words, offsets = hash_words(rows["text"], alphabet)
            windows = _hash_windows(words, width)
            sets = [
                (
                    sorted_unique(windows[start : end - width + 1])
                    if end - start >= width
                    else _hash_windows(words[start:end], width)[:1]
                )
                for start, end in pairwise(offsets.tolist())
            ]
            yield rows.drop_columns("text"), sets


def _to_int64_lists(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def _summarize_sets(batches: Batches, width: int, probed_share: Fraction) -> Batches:
    max_probe_hash = np.uint64(min(int(probed_share * 2**64), 2**64 - 1))
    for rows, sets in _iter_shingle_sets(batches, width):
        columns = {
            "size": np.array([len(shingles) for shingles in sets], np.int64),
            "set_hash": np.array([shingles.sum() for shingles in sets]).view(np.int64),
            "set_check": np.array(
                [np.bitwise_xor.reduce(shingles) for shingles in sets]
            ).view(np.int64),
            "probe": _to_int64_lists(
                [shingles[shingles <= max_probe_hash] for shingles in sets]
            ),
        }
        yield pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)


def _with_shingle_sets(batches: Batches, width: int) -> Batches:
    for rows, sets in _iter_shingle_sets(batches, width):
        yield rows.append_column("shingles", _to_int64_lists(sets))


def choose_prefix(
    size: int, frequencies: np.ndarray, weights: np.ndarray, threshold: Fraction
) -> tuple[int, int]:
    """Return the length in bundles of a set's cheapest prefix, and how many of its shingles a candidate must match.

    Bundles are ordered rarest first; `frequencies` counts the sets containing each one and `weights` its shingles. The
    set's other shingles are unique to it and precede the bundles at no cost. Costs are estimated for candidates of the
    same size, which only join on the first part of the prefix. The number of candidates with `m` matches is at most
    the total number of matches divided by `m`.
    """
    min_overlap = math.ceil(size * threshold)
    same_size_overlap = math.ceil(2 * size * threshold / (1 + threshold))
    remaining = weights.sum() - lengths_to_offsets(weights)
    matches = np.minimum(same_size_overlap - remaining, min_overlap)
    joined_rows = lengths_to_offsets(frequencies - 1)
    candidates = np.minimum(
        lengths_to_offsets((frequencies - 1) * weights) / np.maximum(matches, 1),
        joined_rows,
    )
    cost = joined_rows + candidates * (VERIFY_COST + len(weights) / VERIFY_COST)
    required_matches = int(matches[np.where(matches >= 1, cost, np.inf).argmin()])
    return int((remaining > min_overlap - required_matches).sum()), required_matches


def _parity_bitmap(bundles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Flip one bit per shared shingle. Two bitmaps' Hamming distance is at most their sets' symmetric difference."""
    bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(concat_ranges(bundles % bits, weights) % bits, minlength=bits) & 1
    ).view(np.int64)


def _with_prefixes(batches: Batches, threshold: Fraction) -> Batches:
    """Add the required `matches`, the `crowded` flag, the shingle count `before` each prefix bundle, and `parity`."""
    for batch in batches:
        new_columns = {"matches": [], "crowded": [], "before": [], "parity": []}
        list_columns = (
            to_numpy_rows(batch[name]) for name in ("bundles", "holders", "weights")
        )
        for size, bundles, frequencies, weights in zip(
            batch["size"].to_pylist(), *list_columns
        ):
            prefix_length, matches = choose_prefix(
                size, frequencies, weights, threshold
            )
            new_columns["matches"].append(matches)
            new_columns["crowded"].append(
                bool(frequencies[:prefix_length].sum() - prefix_length > HOT_KEY_ROWS)
            )
            new_columns["before"].append(
                size - weights.sum() + lengths_to_offsets(weights[: prefix_length - 1])
            )
            new_columns["parity"].append(_parity_bitmap(bundles, weights))
        yield pa.record_batch(
            {name: batch[name] for name in ("set_id", "size", "bundles", "weights")}
            | new_columns
        )


def _compute_overlaps(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(
            to_numpy_rows(batch["bundles"]),
            to_numpy_rows(batch["weights"]),
            to_numpy_rows(batch["right_bundles"]),
        )
        overlaps = [
            weights[np.isin(left, right, assume_unique=True, kind="sort")].sum()
            for left, weights, right in pairs
        ]
        yield batch.select(["left", "right", "sizes"]).append_column(
            "overlap", pa.array(overlaps, pa.int64())
        )


class _PrefixIndex:
    """The materialized tables for one self-join.

    `rows` holds each document's `SET_KEY`, `sets` holds each distinct set, and `indexed` holds the bundles and prefix
    of each set that may have a match.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        texts = select_keyed_texts(docs)
        summaries = texts.mapInArrow(
            partial(
                _summarize_sets,
                width=width,
                probed_share=1 - self.threshold + PROBE_MARGIN,
            ),
            "doc_id long, row_id long, row_hash long, size long, set_hash long, set_check long, probe array<long>",
        )
        self.rows = stored(
            summaries.withColumn("row_no", monotonically_increasing_id())
        )
        self.sets = stored(self._distinct_sets())
        eligible_sets = self.sets.filter(
            (col("size") > 0) & self._may_match(col("size") - col("own"))
        )
        eligible_texts = lookup_join(
            texts, eligible_sets.select(*ROW_KEY, "set_id"), ROW_KEY
        ).groupBy("set_id")
        shingled = eligible_texts.agg(first("text").alias("text")).mapInArrow(
            partial(_with_shingle_sets, width=width),
            "set_id long, shingles array<long>",
        )
        with_prefixes = self._bundled(stored(shingled)).mapInArrow(
            partial(_with_prefixes, threshold=self.threshold),
            "set_id long, size long, bundles array<long>, weights array<long>,"
            " matches long, crowded boolean, before array<long>, parity array<long>",
        )
        self.indexed = stored(with_prefixes)

    def _may_match(self, shared_count: Column) -> Column:
        return (
            shared_count * self.threshold.denominator
            >= col("size") * self.threshold.numerator
        )

    def _least_overlap(self, size_sum: str) -> Column:
        """Return the minimum overlap that meets the threshold for two sets whose sizes add up to `size_sum`."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        return expr(
            f"(({size_sum}) * {numerator} + {denominator - 1}) div {denominator}"
        )

    def _distinct_sets(self) -> DataFrame:
        """Return each distinct set with a representative row and `own`, its count of shingles proven unique to it."""
        probed = self.rows.select("set_hash", explode("probe").alias("shingle"))
        hash_ranges = probed.groupBy("shingle").agg(
            F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last")
        )
        unique_counts = (
            hash_ranges.filter("set_hash = last")
            .groupBy("set_hash")
            .agg(count("*").alias("own"))
        )
        sets = self.rows.groupBy(*SET_KEY, "size").agg(
            F.min("row_no").alias("set_id"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            *(min_by(name, "row_no").alias(name) for name in ROW_KEY),
        )
        return sets.join(unique_counts, "set_hash", "left").fillna({"own": 0})

    def _bundled(self, shingled: DataFrame) -> DataFrame:
        """Group each set's shared shingles into bundles, rarest first. A bundle's id is its smallest shingle hash."""
        exploded = shingled.selectExpr(
            "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS bundle"
        )
        shingle_stats = exploded.groupBy("bundle").agg(
            count("*").alias("holders"), bit_xor(xxhash64("set_id")).alias("who")
        )
        bundles = shingle_stats.filter("holders > 1").groupBy("holders", "who")
        bundles = bundles.agg(
            F.min("bundle").alias("bundle"), count("*").alias("weight")
        ).drop("who")
        ranked = skew_join(exploded, bundles, ["bundle"]).groupBy("set_id", "size")
        ranked = ranked.agg(
            sort_array(collect_list(struct("holders", "bundle", "weight"))).alias(
                "ranked"
            ),
            F.sum("weight").alias("shared"),
        )
        return ranked.filter(self._may_match(col("shared"))).selectExpr(
            "set_id",
            "size",
            "ranked.bundle AS bundles",
            "ranked.weight AS weights",
            "ranked.holders AS holders",
        )

    def postings(self) -> DataFrame:
        """Return one row per bundle in each set's prefix."""
        exploded = self.indexed.select(
            "*", posexplode("before").alias("place", "position")
        )
        set_columns = (
            "set_id",
            "size",
            "before[0] AS own",
            "parity",
            "matches",
            "crowded",
        )
        return exploded.selectExpr(
            "bundles[place] AS bundle",
            "weights[place] AS weight",
            "position",
            *set_columns,
        )

    def candidates(
        self, left: DataFrame, right: DataFrame, wanted: Column
    ) -> DataFrame:
        """Return pairs with enough prefix matches. The `wanted` filter sees `right` columns with a `right_` prefix."""
        right = right.toDF(
            *(name if name == "bundle" else f"right_{name}" for name in right.columns)
        )
        overlap = self._least_overlap("size + right_size")
        matches = least("matches", "right_matches")
        hamming_distance = " + ".join(
            f"bit_count(parity[{word}] ^ right_parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        passes_filters = (
            (overlap <= expr("least(size - own, right_size - right_own)"))
            & (col("position") < col("size") - overlap + matches)
            & (col("right_position") < col("right_size") - overlap + matches)
            & (
                2 * overlap
                <= expr(f"size - own + right_size - right_own - ({hamming_distance})")
            )
        )
        joined = skew_join(left, right, ["bundle"]).filter(wanted & passes_filters)
        pair_key = (
            least("set_id", "right_set_id").alias("left"),
            greatest("set_id", "right_set_id").alias("right"),
        )
        pairs = joined.groupBy(*pair_key).agg(
            (F.sum("weight") >= F.max(matches)).alias("enough")
        )
        return pairs.filter("enough").drop("enough")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`left`, `right`) pairs that meet the threshold, with their `jaccard` similarity."""
        left = self.indexed.selectExpr("set_id AS left", "size", "bundles", "weights")
        right = self.indexed.selectExpr(
            "set_id AS right", "size AS right_size", "bundles AS right_bundles"
        )
        joined = skew_join(skew_join(pairs, right, ["right"]), left, ["left"])
        joined = joined.selectExpr(
            "left",
            "right",
            "size + right_size AS sizes",
            "bundles",
            "weights",
            "right_bundles",
        )
        overlaps = joined.mapInArrow(
            _compute_overlaps, "left long, right long, sizes long, overlap long"
        )
        similar_pairs = overlaps.filter(col("overlap") >= self._least_overlap("sizes"))
        return similar_pairs.selectExpr(
            "left", "right", "overlap / (sizes - overlap) AS jaccard"
        )


def _find_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each crowded set with two hubs per prefix bundle: the set with fewest rarer shingles, and a random one."""
    hot_postings = postings.filter("crowded").withColumn(
        "lot", xxhash64("set_id") / 2.0**64
    )
    hubs = hot_postings.groupBy("bundle").agg(
        array(
            min_by("set_id", col("position") + col("lot")), min_by("set_id", "lot")
        ).alias("hubs")
    )
    pairs = skew_join(hot_postings, hubs, ["bundle"]).select(
        col("set_id").alias("left"), explode("hubs").alias("right")
    )
    return pairs.filter(col("left") != col("right")).distinct()


def _find_cross_group_pairs(index: _PrefixIndex, groups: DataFrame) -> DataFrame:
    """Return candidates not yet known to be connected. A bundle's largest group never probes, so never self-joins."""
    postings = with_root(index.postings(), groups, "set_id", "group")
    group_sizes = postings.groupBy("bundle", "group").count().groupBy("bundle")
    bundle_stats = group_sizes.agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        count("*").alias("groups"),
    )
    multi_group_postings = stored(
        skew_join(
            postings, bundle_stats.filter("groups > 1").drop("groups"), ["bundle"]
        )
    )
    is_canonical_order = expr("right_group = largest OR group < right_group")
    return index.candidates(
        multi_group_postings.filter("group != largest"),
        multi_group_postings,
        is_canonical_order,
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct `width`-word shingle sets, and map each document to its set.

    Returns the pairs (`left_id`, `right_id`, `jaccard`) between representatives, and the members (`doc_id`,
    `representative_id`, `n_shingles`). A set's representative is its smallest `doc_id`; a document without words
    represents itself. A cluster of near-duplicates has quadratically many pairs; `similarity_classes` avoids this.
    """
    index = _PrefixIndex(docs, width, threshold)
    edges = index.verified(
        index.candidates(
            index.postings(), index.postings(), expr("set_id < right_set_id")
        )
    )
    for side in ("left", "right"):
        edges = skew_join(
            edges,
            index.sets.selectExpr(f"set_id AS {side}", f"first_id AS {side}_id"),
            [side],
        )
    pairs = edges.selectExpr("sort_array(array(left_id, right_id)) AS ids", "jaccard")
    members = skew_join(index.rows, index.sets.select(*SET_KEY, "first_id"), SET_KEY)
    return (
        pairs.selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "jaccard"),
        members.selectExpr(
            "doc_id",
            "if(size > 0, first_id, doc_id) AS representative_id",
            "size AS n_shingles",
        ),
    )


@stores_result
def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Compute connected components, with an edge between documents whose Jaccard similarity is at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest id, null only if all
    are null), `component_size`, `is_first` (true for one row per component, with the smallest id) and the `ROW_KEY`.

    Crowded sets are first verified against a few hubs, which connects large groups of near-duplicates in linear
    time. The prefix join then skips only pairs within the same group, so no edge between groups is missed.
    """
    index = _PrefixIndex(docs, width, threshold)
    groups = union_find(
        index.verified(_find_hub_pairs(index.postings())).drop("jaccard")
    )
    edges = index.verified(_find_cross_group_pairs(index, groups)).drop("jaccard")
    for side in ("left", "right"):
        edges = with_root(edges, groups, side, side)
    sets = with_root(
        with_root(index.sets, groups, "set_id", "root"),
        union_find(edges),
        "root",
        "root",
    )
    rows = skew_join(index.rows.drop("probe"), sets.select(*SET_KEY, "root"), SET_KEY)
    rows = stored(
        rows.selectExpr(
            "doc_id", *ROW_KEY, "row_no", "size", "if(size > 0, root, row_no) AS root"
        )
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_hash", "row_no")
    components = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("component_size")
    )
    return skew_join(rows, components, ["root"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        "row_no = first.row_no AS is_first",
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component in `docs`. Rows with the same id and text are deduplicated too."""
    grouped = (
        similarity_classes(docs, width, threshold)
        .filter("component_size > 1")
        .groupBy(ROW_KEY)
    )
    duplicate_keys = grouped.agg(
        F.max("is_first").alias("one_stays"), F.min("is_first").alias("all_stay")
    )
    duplicate_keys = stored(duplicate_keys.filter("NOT all_stay").drop("all_stay"))
    keyed_docs = with_row_key(docs.select("doc_id", "text", struct("*").alias("row")))
    unique_docs = lookup_join(
        keyed_docs, duplicate_keys.select(ROW_KEY), ROW_KEY, "left_anti"
    ).select("row.*")
    keep_one_keys = duplicate_keys.filter("one_stays")
    if keep_one_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup_join(keyed_docs, keep_one_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
