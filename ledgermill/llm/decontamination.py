"""Detect benchmark items in a corpus, whether quoted, reworded or reordered.

Two searches generate candidates, and each candidate is then verified word by word according to `LeakRule`:

- Corpus windows are compared with item windows by cosine similarity, in a latent space fitted on both. A window is a
  bag of words, so this finds items whose clauses have been reordered.
- An in-order match can omit only a limited number of an item's words, so it contains several of the rarer ones close
  together. Every such cluster is a candidate, so no in-order match is missed, regardless of the latent space.

Words are lowercased sequences of letters and digits, so matching ignores case, punctuation and line breaks. Texts are
read once and the space is fitted once, regardless of benchmark size. The encoded corpus is then hashed into partitions
(*lanes*) of bounded size. Each task holds one partition in memory and streams all items through it in blocks. Neither
table is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffer,
    concat_ranges,
    slice_batch,
    sorted_unique,
)
from ledgermill.llm.benchmark_items import prepare_items
from ledgermill.llm.corpus import ROW_KEY, select_keyed_texts, with_row_key
from ledgermill.llm.latent import (
    PASSAGE_WORDS,
    WORD_TYPE,
    LatentSpace,
    Vocabulary,
    fit_latent_space,
    split_into_passages,
    encode_words,
)
from ledgermill.llm.leak_checks import (
    EXCERPT_SPAN,
    SHARED_PASSAGE,
    SHORT_ITEM,
    STRONG_EVIDENCE,
    WEAK_EVIDENCE,
    Item,
    LeakRule,
    Match,
    sliding_passages,
    match_by_clauses,
    match_in_order,
)
from ledgermill.llm.stages import stored, stores_result
from ledgermill.llm.words import build_letter_alphabet
from ledgermill.operators.skew import lookup_join

WORDS_PER_LOOKUP = 1 << 15
COSINES_PER_PRODUCT = 1 << 18
_ROW = ["row_no", "doc_id", *ROW_KEY]
_LEAK = pa.schema(
    {
        "item_id": pa.int64(),
        "n_items": pa.int64(),
        "evidence": pa.string(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


class _Probe(NamedTuple):
    """A candidate filter for the item at index `owner`, or for its `section` if that is non-empty.

    Any match must contain at least `hits` occurrences of `terms` within `span` words.
    """

    owner: int
    section: list[int]
    terms: set[int]
    hits: int
    span: int


def _build_probes(
    items: list[Item], idf: list[float], rule: LeakRule
) -> Iterator[_Probe]:
    """Yield a probe for each item and for each of its sections.

    A match of `min_words` words still has `min_hits` hits if the `min_words - min_hits` most common words are ignored.
    """

    def make_probe(
        item_idx: int,
        section: list[int],
        texts: list[list[int]],
        min_words: int,
        span: int,
    ) -> _Probe:
        min_hits = math.ceil(min_words / 3)
        terms = {
            term
            for text in texts
            for term in sorted(text, key=idf.__getitem__)[min_words - min_hits :]
        }
        return _Probe(item_idx, section, terms, min_hits, span)

    for item_idx, item in enumerate(items):
        yield make_probe(
            item_idx, [], [item.words], min(item.alone, item.with_answer), item.span
        )
        # Sections overlap so that every passage is fully contained in one of them, wherever it starts.
        for start in range(
            0, max(len(item.words) - PASSAGE_WORDS, 0) + 1, PASSAGE_WORDS
        ):
            section = item.words[start : start + 2 * PASSAGE_WORDS - 1]
            yield make_probe(
                item_idx,
                section,
                sliding_passages(section),
                rule.excerpt_words,
                EXCERPT_SPAN,
            )


class _ProbeIndex:
    """An inverted index from each term to the probes that contain it."""

    def __init__(self, probes: list[_Probe], term_count: int):
        terms = np.array([term for probe in probes for term in probe.terms], np.int64)
        probe_ids = np.repeat(
            np.arange(len(probes)), [len(probe.terms) for probe in probes]
        )
        self.numbers = probe_ids[terms.argsort()]
        self.counts = np.bincount(terms, minlength=term_count)
        self.probes, self.starts = probes, lengths_to_offsets(self.counts)
        self.hits, self.spans = np.array(
            [(probe.hits, probe.span) for probe in probes]
        ).T

    def met_in(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions in `terms` where a probe reaches its required hits, and the ids of those probes."""
        for start in range(0, len(terms), WORDS_PER_LOOKUP):
            chunk = terms[start : start + WORDS_PER_LOOKUP + self.spans.max()]
            counts = self.counts[chunk]
            keys = np.sort(
                self.numbers[concat_ranges(self.starts[chunk], counts)] << 32
                | np.arange(len(chunk)).repeat(counts)
            )
            probe_ids = keys >> 32
            positions = keys & 0xFFFFFFFF
            last_hit = np.arange(len(keys)) + self.hits[probe_ids] - 1
            is_match = (last_hit < len(keys)) & (
                keys.take(last_hit, mode="clip") - keys < self.spans[probe_ids]
            )
            is_match &= positions < WORDS_PER_LOOKUP
            yield start + positions[is_match], probe_ids[is_match]


class _ItemBlock:
    """A block of items indexed for search. Their words get term ids starting at 1, and all other words map to 0."""

    def __init__(self, batch: pa.RecordBatch, space: LatentSpace, rule: LeakRule):
        self.rows = batch.to_pylist()
        self.space = space
        self.rule = rule
        codes = [
            get_byte_buffer(batch[name])[0].view(WORD_TYPE)
            for name in ("words", "answer")
        ]
        self.codes = sorted_unique(np.concatenate([np.zeros(1, WORD_TYPE), *codes]))

        def to_term_ids(words: bytes) -> list[int]:
            return self.codes.searchsorted(np.frombuffer(words, WORD_TYPE)).tolist()

        self.items = [
            Item.of(
                to_term_ids(row["words"]),
                to_term_ids(row["answer"]),
                row["length"],
                rule,
            )
            for row in self.rows
        ]
        idf = space.idf[space.vocabulary.terms(self.codes)].tolist()
        self.index = _ProbeIndex(
            list(_build_probes(self.items, idf, rule)), len(self.codes)
        )
        self.windows, self.owners, _ = space.windows(
            *split_into_passages(batch["words"])
        )

    def _gatherings(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return the (position, probe id) of every probe match, keyed by (text index, item index)."""
        probe_matches = defaultdict(list)
        for positions, probe_ids in self.index.met_in(terms):
            text_indices = offsets.searchsorted(positions, "right") - 1
            for text_idx, position, probe_id in zip(
                text_indices.tolist(),
                (positions - offsets[text_indices]).tolist(),
                probe_ids.tolist(),
            ):
                probe_matches[text_idx, self.index.probes[probe_id].owner].append(
                    (position, probe_id)
                )
        return probe_matches

    def _close_windows(
        self, passages: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set]:
        """Return the start positions of text windows similar to an item window, keyed by (text index, item index)."""
        similar_windows = defaultdict(set)
        step = max(COSINES_PER_PRODUCT // len(self.windows), 1)
        for start in range(0, len(passages), step):
            windows, text_indices, window_starts = self.space.windows(
                passages, offsets, start, start + step
            )
            hits = np.flatnonzero(windows @ self.windows.T >= self.rule.min_cosine)
            text_hits, item_hits = np.divmod(hits, len(self.windows))
            for text_idx, item_idx, window_start in zip(
                text_indices[text_hits].tolist(),
                self.owners[item_hits].tolist(),
                window_starts[text_hits].tolist(),
            ):
                similar_windows[text_idx, item_idx].add(window_start)
        return similar_windows

    def _in_order(
        self, text: np.ndarray, item: Item, probe_matches: list[tuple[int, int]]
    ) -> Iterator[Match | None]:
        margin, regions = max(item.span, EXCERPT_SPAN), []
        for position, probe_id in sorted(probe_matches):
            if not regions or position - margin > regions[-1][1]:
                regions.append([max(position - margin, 0), 0, set()])
            regions[-1][1] = position + margin + len(item.answer) + PASSAGE_WORDS
            regions[-1][2].add(probe_id)
        for start, end, probe_ids in regions:
            sections = [
                section
                for probe_id in probe_ids
                if (section := self.index.probes[probe_id].section)
            ]
            yield match_in_order(text, start, end, item, sections, self.rule)

    def _leak(self, item_idx: int, match: Match, passages: np.ndarray) -> dict:
        row = self.rows[item_idx]
        num_words = len(self.items[item_idx].words)
        matched_passages = passages[
            match.first_word // PASSAGE_WORDS : -(-match.end_word // PASSAGE_WORDS)
        ]
        item_windows = self.windows[
            slice(*self.owners.searchsorted([item_idx, item_idx + 1]))
        ].astype(np.float64)
        cosine = min(
            (
                self.space.windows(
                    matched_passages, lengths_to_offsets([len(matched_passages)])
                )[0]
                @ item_windows.T
            ).max(),
            1.0,
        )
        weak_evidence = (
            SHARED_PASSAGE
            if row["is_shared"]
            else SHORT_ITEM if num_words < self.rule.telling_words else None
        )
        leak_fields = {
            "evidence": weak_evidence or match.evidence,
            "lcs_share": match.words / num_words,
            "cosine": cosine,
        }
        return row | match._asdict() | leak_fields

    def leaks_in(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield the text index and the best match for each item found in each of the encoded `texts`."""
        passages, offsets = split_into_passages(texts)
        terms = (
            pc.index_in(passages.ravel(), pa.array(self.codes)).fill_null(0).to_numpy()
        )
        probe_matches = self._gatherings(terms, offsets * PASSAGE_WORDS)
        similar_windows = self._close_windows(passages, offsets)
        terms_by_text = np.split(terms, offsets[1:-1] * PASSAGE_WORDS)
        for text_idx, item_idx in probe_matches.keys() | similar_windows.keys():
            text, item = terms_by_text[text_idx], self.items[item_idx]
            reordered = (
                match_by_clauses(text, start, item, self.rule)
                for start in similar_windows[text_idx, item_idx]
            )
            if matches := [
                *filter(
                    None, self._in_order(text, item, probe_matches[text_idx, item_idx])
                )
            ] or [*filter(None, reordered)]:
                best_match = max(
                    matches, key=lambda match: (match.words, -match.first_word)
                )
                yield text_idx, self._leak(
                    item_idx,
                    best_match,
                    passages[offsets[text_idx] : offsets[text_idx + 1]],
                )


def _encode_with_vocabulary(batches: Batches, vocabulary: Vocabulary) -> Batches:
    """Encode each text, mapping words that occur in no item to 0, which takes almost no disk space."""
    alphabet = build_letter_alphabet()
    for chunk in (part for batch in batches for part in slice_batch(batch, "text")):
        codes, offsets = encode_words(chunk["text"], alphabet)
        codes *= vocabulary.terms(codes) > 0
        yield chunk.drop_columns("text").append_column(
            "words", to_binary_array(codes, offsets)
        )


def _search_partition(
    batches: Batches, space: LatentSpace, rule: LeakRule, block_words: int
) -> Batches:
    """Find the leaks in one partition. Its texts must come before the items, which have a null `row_no`."""
    corpus_chunks = []
    for batch in batches:
        corpus_chunks += slice_batch(
            batch.select([*_ROW, "words"])[
                : batch.num_rows - batch["row_no"].null_count
            ],
            "words",
        )
        for items in slice_batch(
            batch.filter(batch["row_no"].is_null()),
            "words",
            block_words * WORD_TYPE.itemsize,
        ):
            block = _ItemBlock(items, space, rule)
            for chunk in corpus_chunks:
                if matches := list(block.leaks_in(chunk["words"])):
                    doc_keys = chunk.select(_ROW).take(
                        [text_idx for text_idx, _ in matches]
                    )
                    leaks = pa.RecordBatch.from_pylist(
                        [leak for _, leak in matches], _LEAK
                    )
                    yield pa.record_batch(
                        [*doc_keys.columns, *leaks.columns], [*_ROW, *_LEAK.names]
                    )


def _merge_weak_evidence(leaks: DataFrame) -> DataFrame:
    is_weak = col("evidence").isin(*WEAK_EVIDENCE)
    columns = leaks.drop("row_no").columns
    first_leak = (
        F.min(struct(*columns)).withField("n_items", F.sum("n_items")).alias("first")
    )
    merged = (
        leaks.where(is_weak)
        .groupBy("row_no", "evidence")
        .agg(first_leak)
        .select("first.*")
    )
    return leaks.where(~is_weak).select(columns).union(merged)


@stores_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rank: int = 96,
    passes: int = 1,
    block_words: int = 1 << 16,
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per row of `docs` and item of `benchmark` (`item_id`, `text`, optional `answer`) found in it.

    Besides `doc_id`, the `ROW_KEY` columns and `item_id`, each row describes the best match, or the earliest on a tie:
    its `evidence` (see `LeakRule`), `lcs_share`, `has_answer`, the `cosine` of its most similar window, and the word
    range that was checked, from `first_word` to `end_word` (exclusive). Texts and items without words never match.

    Items with the same words and answer are merged under their minimum id and counted in `n_items`; duplicate rows
    count once. Likewise, a document's matches with the same kind of weak evidence are merged into one row.

    The latent space has `rank` dimensions and is fitted in `passes` scans of the encoded corpus. Each task holds about
    `lane_bytes` of that corpus and `block_words` words of the items in memory; neither setting affects the results.
    """
    items = prepare_items(benchmark, rule)
    size_observation = Observation()
    vocabulary = Vocabulary.of(items.select(concat("words", "answer").alias("words")))
    key_schema = ", ".join(f"{name} long" for name in _ROW)
    texts = select_keyed_texts(docs).select(
        monotonically_increasing_id().alias("row_no"), "*"
    )
    corpus = texts.mapInArrow(
        partial(_encode_with_vocabulary, vocabulary=vocabulary),
        f"{key_schema}, words binary",
    )
    corpus = stored(
        corpus.where("length(words) > 0").observe(
            size_observation, expr("sum(length(words) + 64) AS bytes")
        )
    )
    space = fit_latent_space(corpus, items, vocabulary, rank, passes)

    num_partitions = max(
        math.ceil((size_observation.get["bytes"] or 0) / lane_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    combined = corpus.withColumn(
        "lane", pmod(F.hash("row_no"), lit(num_partitions))
    ).unionByName(
        items.withColumn("lane", explode(sequence(lit(0), lit(num_partitions - 1)))),
        allowMissingColumns=True,
    )
    search_fn = partial(
        _search_partition, space=space, rule=rule, block_words=block_words
    )
    partitioned = combined.repartitionById(num_partitions, "lane").sortWithinPartitions(
        isnull("row_no")
    )
    leaks = partitioned.mapInArrow(
        search_fn, f"{key_schema}, {from_arrow_schema(_LEAK).toDDL()}"
    )
    return _merge_weak_evidence(stored(leaks))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: Sequence[str] = STRONG_EVIDENCE,
    **options,
) -> DataFrame:
    """Drop the rows of `docs` for which `find_leaks`, called with `options`, reports any of these `evidence` kinds."""
    packed = with_row_key(docs.select("doc_id", "text", struct("*").alias("row")))
    contaminated_keys = (
        find_leaks(docs, benchmark, **options)
        .where(col("evidence").isin(*evidence))
        .select(ROW_KEY)
    )
    return lookup_join(packed, contaminated_keys, ROW_KEY, "left_anti").select("row.*")
