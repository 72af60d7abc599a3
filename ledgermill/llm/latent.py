"""Latent semantic analysis of a corpus: a distributed randomized SVD of its TF-IDF passage matrix.

A corpus is a table whose binary column `words` holds each text's words as 32-bit codes. Each text is split into
*passages* of 16 words, the last one padded with code 0, and two adjacent passages form a *window*. A `Vocabulary` maps
each code to a *term*, a column of the matrix. Term 0 represents all out-of-vocabulary words and has zero weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermill.llm.batches import (
    Batches,
    lengths_to_offsets,
    get_byte_buffer,
    concat_ranges,
    slice_batch,
    sorted_unique,
    sum_over_tasks,
)
from ledgermill.llm.words import hash_words

WORD_TYPE = np.dtype("<u4")
PASSAGE_WORDS = 16
WINDOW_WORDS = 2 * PASSAGE_WORDS
# These limits cap the size of the model serialized with each task, regardless of the number of words.
SLOTS, MAX_TERMS = 1 << 20, 1 << 15
PASSAGES_PER_MATMUL = 16_384
# Summing this many vectors at a time keeps them in the CPU cache.
CACHED_ROWS = 512


def encode_words(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-null texts as a flat array of nonzero word codes, and return it with each text's offsets."""
    hashes, offsets = hash_words(texts, alphabet)
    return np.maximum(hashes >> 32, 1).astype(WORD_TYPE), offsets


def split_into_passages(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split encoded texts into one row of codes per passage, and return the rows with each text's row offsets."""
    data, offsets = get_byte_buffer(words)
    lengths = np.diff(offsets) // WORD_TYPE.itemsize
    pad_positions = np.repeat(
        offsets[1:] // WORD_TYPE.itemsize, -lengths % PASSAGE_WORDS
    )
    return np.insert(data.view(WORD_TYPE), pad_positions, 0).reshape(
        -1, PASSAGE_WORDS
    ), lengths_to_offsets(-(-lengths // PASSAGE_WORDS))


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hash buckets (`slots`) of a set of words. Beyond `MAX_TERMS` buckets, several share a term."""

    slots: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the `words` column of encoded texts."""

        def extract_slots(batches: Batches) -> Batches:
            for batch in batches:
                codes = get_byte_buffer(batch["words"])[0].view(WORD_TYPE)
                yield pa.record_batch(
                    {"slot": sorted_unique(codes % SLOTS).astype(np.int32)}
                )

        return cls(
            np.sort(
                texts_df.mapInArrow(extract_slots, "slot int")
                .distinct()
                .toArrow()["slot"]
                .to_numpy()
            )
        )

    @property
    def size(self) -> int:
        return min(len(self.slots), MAX_TERMS) + 1

    @cached_property
    def _slot_terms(self) -> np.ndarray:
        table = np.zeros(SLOTS, np.uint16)
        table[self.slots] = np.arange(len(self.slots)) % MAX_TERMS + 1
        return table

    def terms(self, codes: np.ndarray) -> np.ndarray:
        return self._slot_terms.take(codes & (SLOTS - 1)) * (codes > 0)


def sum_selected_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of `indices`. This is a sparse-dense matrix product."""
    sums = np.zeros((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(indices), CACHED_ROWS):
        for column in indices[start : start + CACHED_ROWS].T:
            sums[start : start + CACHED_ROWS] += vectors.take(column, axis=0)
    return sums


def _sum_by_term(vectors: np.ndarray, passages: np.ndarray, count: int) -> np.ndarray:
    """For each term, sum the vectors of the passages containing it. This is the transpose of `sum_selected_vectors`."""
    positions = np.flatnonzero(passages)
    terms = passages.ravel()[positions]
    term_counts = np.bincount(terms, minlength=count)
    row_offsets = lengths_to_offsets(-(-term_counts // PASSAGE_WORDS))
    indices = np.full(row_offsets[-1] * PASSAGE_WORDS, len(passages))
    indices[concat_ranges(row_offsets[:-1] * PASSAGE_WORDS, term_counts)] = (
        positions[terms.argsort(kind="stable")] // PASSAGE_WORDS
    )
    partial_sums = sum_selected_vectors(
        np.pad(vectors, [(0, 1), (0, 0)]), indices.reshape(-1, PASSAGE_WORDS)
    )
    sums = np.zeros((count, vectors.shape[1]), np.float32)
    sums[term_counts > 0] = np.add.reduceat(
        partial_sums, row_offsets[:-1][term_counts > 0]
    )
    return sums


def mask_duplicate_terms(passages: np.ndarray) -> np.ndarray:
    """Sort each passage and replace duplicate terms with 0, so that a repeated word cannot dominate the others."""
    sorted_terms = np.sort(passages, axis=1)
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return sorted_terms


def _count_passage_frequencies(passages: np.ndarray, count: int) -> np.ndarray:
    """Count the passages containing each term. The entry for term 0 holds the total number of passages."""
    counts = np.bincount(passages.ravel(), minlength=count)
    counts[0] = len(passages)
    return counts


def _gram_product(
    passages: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where the rows of A are the passages' L2-normalized TF-IDF vectors."""
    projected = sum_selected_vectors(idf[:, None] * basis, passages)
    projected /= np.maximum((idf**2).take(passages).sum(axis=1, keepdims=True), 1e-9)
    return idf[:, None] * _sum_by_term(projected, passages, len(idf))


def _sum_over_passages(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    map_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    def iter_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        max_bytes = PASSAGES_PER_MATMUL * PASSAGE_WORDS * WORD_TYPE.itemsize * 7 // 8
        for chunk in (
            part for batch in batches for part in slice_batch(batch, "words", max_bytes)
        ):
            passages, _ = split_into_passages(chunk["words"])
            for start in range(0, len(passages), PASSAGES_PER_MATMUL):
                yield map_func(
                    mask_duplicate_terms(
                        vocabulary.terms(passages[start : start + PASSAGES_PER_MATMUL])
                    )
                )

    return sum_over_tasks(texts_df.select("words"), iter_partial_sums, shape)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-20))[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """Each term's `idf`, and the leading `singular_values` and right singular `vectors` of the passage matrix."""

    vocabulary: Vocabulary
    idf: np.ndarray
    singular_values: np.ndarray
    vectors: np.ndarray

    @cached_property
    def term_vectors(self) -> np.ndarray:
        """Each term's contribution to a passage's latent vector.

        Rare terms are the most informative but are poorly captured by the leading dimensions, so each term's vector
        is rescaled to its IDF weight.
        """
        return self.idf[:, None] * _normalize_rows(self.vectors)

    def windows(
        self,
        passages: np.ndarray,
        offsets: np.ndarray,
        start: int = 0,
        end: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unit vectors, text indices and word offsets of the windows starting at `passages[start:end]`.

        The last passage of a text does not start a window unless it is the text's only passage.
        """
        passage_indices = np.arange(start, len(passages[:end]))
        text_indices = offsets.searchsorted(passage_indices, "right") - 1
        terms = mask_duplicate_terms(
            self.vocabulary.terms(passages[start : start + len(passage_indices) + 1])
        )
        sums = sum_selected_vectors(self.term_vectors, terms)
        has_next = passage_indices + 1 < offsets[text_indices + 1]
        sums[:-1] += sums[1:] * has_next[: len(sums) - 1, None]
        window_starts = np.flatnonzero(
            has_next | (passage_indices == offsets[text_indices])
        )
        return (
            _normalize_rows(sums[window_starts]),
            text_indices[window_starts],
            (passage_indices - offsets[text_indices])[window_starts] * PASSAGE_WORDS,
        )


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    vocabulary: Vocabulary,
    rank: int,
    passes: int,
) -> LatentSpace:
    """Compute a truncated SVD of the passage matrix of the encoded texts in `corpus` and `queries`.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011). One
    scan counts the terms, and each of the `passes` further scans multiplies by `A.T @ A`; only a terms-by-rank sum is
    collected from the executors. The queries are upweighted to match the total weight of the corpus, so that the
    directions that distinguish them are retained regardless of corpus size.
    """

    def sum_per_dataset(
        map_func: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> Iterator[np.ndarray]:
        return (
            _sum_over_passages(texts_df, vocabulary, map_func, shape)
            for texts_df in (corpus, queries)
        )

    num_terms = vocabulary.size
    corpus_counts, query_counts = sum_per_dataset(
        partial(_count_passage_frequencies, count=num_terms), (num_terms,)
    )
    idf = np.log(
        (corpus_counts[0] + query_counts[0] + 2) / (corpus_counts + query_counts + 1)
    ).astype(np.float32)
    idf[0] = 0
    query_weight = max(corpus_counts[0] / max(query_counts[0], 1), 1)
    product = np.random.default_rng(0).standard_normal(
        (num_terms, min(rank, num_terms))
    )
    for _ in range(passes):
        basis = np.linalg.qr(product).Q.astype(np.float32)
        corpus_product, query_product = sum_per_dataset(
            partial(_gram_product, idf=idf, basis=basis), basis.shape
        )
        product = corpus_product + query_weight * query_product
    # The Nystroem approximation A.T @ A ~= product @ pinv(basis.T @ product) @ product.T avoids another scan.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factors = np.linalg.svd(
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return LatentSpace(vocabulary, idf, factors.S, factors.U.astype(np.float32))
