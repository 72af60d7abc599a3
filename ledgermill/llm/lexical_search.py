"""Exact top-k BM25 search, evaluated term-at-a-time on short posting lists and document-at-a-time on long ones.

This is the hybrid strategy of Fontoura et al., "Evaluation strategies for top-k queries over memory-resident inverted
indexes" (VLDB 2011). A query's short lists are summed into accumulators. These provide an initial threshold, then act
as an extra posting list, with its own upper bound, in the MaxScore traversal, which skips most long-list entries.

Queries are joined to the index on term, so a task receives only the posting lists that a block of queries needs from a
segment, and neither table is collected to the driver. Scores are integers, so summation order cannot affect ranking.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from ledgermill.functions.text import ascii_lower
from ledgermill.llm.batches import (
    Batches,
    get_byte_buffer,
    concat_ranges,
    iter_sorted_groups,
)
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.inverted_index import (
    COUNT_TYPE,
    DOCUMENT_LIST_TERM,
    POSITION_BITS,
    PLACE_TYPE,
    TERM_PATTERN,
    InvertedIndex,
)
from ledgermill.llm.stages import stored, stores_result
from ledgermill.operators.skew import lookup_join
from ledgermill.session import get_shuffle_partitions

# Sentinel that follows the last document position in every posting list.
END = 1 << POSITION_BITS
HITS_SCHEMA = pa.schema(
    [("query_no", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, with k1 in tenths and b in percent.

    Given N documents with L terms in total, a term with document frequency df has the weight
    floor(1000 ln((2N + 2) / (2 df + 1))). For each occurrence of the term in a query, a document of length n with term
    frequency tf scores weight * (10^9 tf div (1000 tf + k1 m)), where m = 100 - b + (b n N div L).
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent."
            )

    def damping(self, length: int, documents: int, total_length: int) -> int:
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * length * documents // total_length
        )


class ScoredPostingList(NamedTuple):
    """A posting list in which the document at position `places[i]` scores `factor * impacts[i]`.

    `bound` is an upper bound on those scores, and `places` ends with the `END` sentinel.
    """

    bound: int
    factor: int
    places: list[int]
    impacts: list[int]


class TopHits:
    """A min-heap of the top `size` documents seen so far. Scores below `threshold` cannot reach the final top-k."""

    def __init__(self, size: int):
        self.size, self.heap, self.threshold = size, [], 1

    def offer(self, score: int, doc_id: int | None) -> None:
        hit = (score, doc_id is not None, -(doc_id or 0))
        (heapq.heappush if len(self.heap) < self.size else heapq.heappushpop)(
            self.heap, hit
        )
        if len(self.heap) == self.size:
            self.threshold = max(self.threshold, self.heap[0][0])

    def expect(self, partial_scores: np.ndarray) -> None:
        """Raise the threshold using lower bounds on the scores of documents that have not been offered yet."""
        if len(partial_scores) >= self.size:
            self.threshold = max(
                self.threshold,
                int(np.partition(partial_scores, -self.size)[-self.size]),
            )

    def hits(self) -> Iterator[dict]:
        return (
            {"score": score, "doc_id": -negated_id if has_id else None}
            for score, has_id, negated_id in self.heap
        )


def search_max_score(
    posting_lists: list[ScoredPostingList], doc_ids: list[int | None], top_hits: TopHits
) -> None:
    """Offer every document that reaches the threshold to `top_hits`, using MaxScore (Turtle and Flood, 1995).

    Non-essential lists, whose upper bounds sum to less than the threshold, generate no candidates. Their cursors only
    advance to candidates from the essential lists, and only while the threshold is still reachable.
    """
    if not posting_lists:
        return
    upper_bounds, factors, positions, impacts = zip(
        *sorted(posting_lists, key=lambda postings: postings.bound)
    )
    cumulative_bounds = list(accumulate(upper_bounds))
    cursors = [0] * len(posting_lists)
    first_essential = bisect_left(cumulative_bounds, top_hits.threshold)
    position = min(
        (list_positions[0] for list_positions in positions[first_essential:]),
        default=END,
    )
    while position < END:
        score = 0
        next_position = END
        threshold = top_hits.threshold
        for i in range(first_essential, len(posting_lists)):
            if positions[i][cursors[i]] == position:
                score += factors[i] * impacts[i][cursors[i]]
                cursors[i] += 1
            next_position = min(next_position, positions[i][cursors[i]])
        for i in range(first_essential - 1, -1, -1):
            if score + cumulative_bounds[i] < threshold:
                break
            cursor = cursors[i] = bisect_left(positions[i], position, cursors[i])
            if positions[i][cursor] == position:
                score += factors[i] * impacts[i][cursor]
        if score >= threshold:
            top_hits.offer(score, doc_ids[position])
            first_essential = bisect_left(cumulative_bounds, top_hits.threshold)
        position = next_position


class _Segment:
    """The posting lists that a block of queries needs from one segment, with precomputed impact scores.

    The list for `DOCUMENT_LIST_TERM` must come first.
    """

    def __init__(
        self, posting_lists: pa.RecordBatch, damping: partial, short_share: float
    ):
        self.doc_ids = posting_lists["doc_ids"][0].as_py()
        position_bytes, offsets = get_byte_buffer(posting_lists["places"])
        self.places = position_bytes.view(PLACE_TYPE)
        self.bounds = offsets // PLACE_TYPE.itemsize
        counts = (
            get_byte_buffer(posting_lists["counts"])[0]
            .view(COUNT_TYPE)
            .astype(np.int64)
        )
        length_norms = np.array(
            [damping(length) for length in counts[: len(self.doc_ids)].tolist()]
        )
        self.impacts = (
            10**9 * counts // (1000 * counts + length_norms.take(self.places))
        )
        self.lengths = np.diff(self.bounds)
        self.is_short = self.lengths <= short_share * len(self.doc_ids)
        self.opened = {}

    def long_list(self, list_index: int, factor: int) -> ScoredPostingList:
        if list_index not in self.opened:
            entries = slice(*self.bounds[list_index : list_index + 2])
            impacts = self.impacts[entries].tolist()
            self.opened[list_index] = (
                max(impacts),
                [*self.places[entries].tolist(), END],
                impacts,
            )
        max_impact, positions, impacts = self.opened[list_index]
        return ScoredPostingList(factor * max_impact, factor, positions, impacts)

    def term_at_a_time(
        self, list_indices: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and accumulated scores of the documents in the given posting lists."""
        entries = concat_ranges(self.bounds[list_indices], self.lengths[list_indices])
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(
            scores,
            self.places[entries],
            self.impacts[entries] * factors.repeat(self.lengths[list_indices]),
        )
        return np.flatnonzero(scores), scores[scores > 0]

    def search(self, terms: list[tuple[int, int]], top_hits: TopHits) -> None:
        """Evaluate one query, given as `(posting list index, impact factor)` pairs."""
        list_indices, factors = np.array(terms).T
        is_short = self.is_short[list_indices]
        posting_lists = [
            self.long_list(*term) for term, short in zip(terms, is_short) if not short
        ]
        positions, partial_scores = self.term_at_a_time(
            list_indices[is_short], factors[is_short]
        )
        if len(positions):
            posting_lists.append(
                ScoredPostingList(
                    int(partial_scores.max()),
                    1,
                    [*positions.tolist(), END],
                    partial_scores.tolist(),
                )
            )
        top_hits.expect(partial_scores)
        search_max_score(posting_lists, self.doc_ids, top_hits)


def _search_partition(
    batches: Batches, top: int, damping: partial, short_share: float
) -> Batches:
    """Search the segments in one partition, carrying each query's top hits and threshold across segments."""
    for _, segments in groupby(
        iter_sorted_groups(batches, ["block", "segment"]),
        lambda batch: batch["block"][0],
    ):
        hits_by_query = defaultdict(partial(TopHits, top))
        for posting_lists in segments:
            segment = _Segment(posting_lists, damping, short_share)
            terms_by_query = defaultdict(list)
            query_columns = (
                posting_lists["askers"].value_parent_indices(),
                *posting_lists["askers"].flatten().flatten(),
            )
            for list_index, query_no, factor in zip(
                *(column.to_numpy().tolist() for column in query_columns)
            ):
                terms_by_query[query_no].append((list_index, factor))
            for query_no, terms in terms_by_query.items():
                segment.search(terms, hits_by_query[query_no])
        rows = [
            hit | {"query_no": query_no}
            for query_no, top_hits in hits_by_query.items()
            for hit in top_hits.hits()
        ]
        yield pa.RecordBatch.from_pylist(rows, HITS_SCHEMA)


def _get_query_terms_by_block(
    index: InvertedIndex, queries: DataFrame, block_terms: int
) -> DataFrame:
    """Return one row per query `block` and required `term`, with `askers` listing its `(query_no, factor)` pairs."""
    num_blocks = math.ceil(
        (queries.agg(F.sum(F.size("terms"))).first()[0] or 1) / block_terms
    )
    query_terms_df = queries.select(
        pmod(xxhash64("query_no"), lit(num_blocks)).alias("block"), "query_no", "terms"
    )
    query_terms_df = stored(
        query_terms_df.withColumn("term", explode("terms"))
        .groupBy("block", "query_no", "term")
        .count()
    )
    indexed_terms_df = lookup_join(
        index.lists.select("term", "df"),
        query_terms_df.select("term").distinct(),
        ["term"],
        "left_semi",
    )
    weight = floor(1000 * ln((2 * index.documents + 2) / (2 * F.sum("df") + 1))).alias(
        "weight"
    )
    weighted_df = lookup_join(
        query_terms_df,
        stored(indexed_terms_df.groupBy("term").agg(weight).filter("weight > 0")),
        ["term"],
    )
    query_factor = struct("query_no", (col("weight") * col("count")).alias("factor"))
    block_terms_df = weighted_df.groupBy("block", "term").agg(
        collect_list(query_factor).alias("askers")
    )
    return stored(
        block_terms_df.union(
            query_terms_df.select("block")
            .distinct()
            .select("block", lit(DOCUMENT_LIST_TERM), array())
        )
    )


@stores_result
def search(
    index: InvertedIndex,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    short_share: float = 0.1,
    block_terms: int = 100_000,
) -> DataFrame:
    """Return the `top` documents for each query as `query_id`, `rank` (1-based), `doc_id` and `score`.

    Only positive scores are returned, so a null, empty or unmatched query produces no rows. Ties are broken by
    ascending `doc_id`, nulls last. Queries are deduplicated on `query_id` and `text`; different texts with the same id,
    or a null id, are ranked independently. Other columns of `queries` are ignored.

    A posting list is short if it contains at most `short_share` of its segment's documents, and queries are processed
    in blocks of about `block_terms` terms. Neither setting affects the result.
    """
    if top < 1:
        raise ValueError("At least one hit must be asked for.")
    terms = regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0).alias(
        "terms"
    )
    distinct_df = queries.select("query_id", sanitize_text()).distinct()
    queries = stored(
        distinct_df.select(
            "query_id", terms, monotonically_increasing_id().alias("query_no")
        )
    )

    postings_df = index.lists.select("segment", "term", "places", "counts", "doc_ids")
    postings_df = lookup_join(
        postings_df, _get_query_terms_by_block(index, queries, block_terms), ["term"]
    )
    postings_df = postings_df.repartition(
        get_shuffle_partitions(queries.sparkSession), "block", "segment"
    )
    damping = partial(
        scoring.damping, documents=index.documents, total_length=index.length
    )
    evaluate = partial(
        _search_partition, top=top, damping=damping, short_share=short_share
    )
    hits_df = postings_df.sortWithinPartitions("block", "segment", "term").mapInArrow(
        evaluate, "query_no long, doc_id long, score long"
    )

    rank_window = Window.partitionBy("query_no").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked_df = hits_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return ranked_df.join(queries.drop("terms"), "query_no").select(
        "query_id", "rank", "doc_id", "score"
    )
