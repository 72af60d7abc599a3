"""Language identification by kernel ridge regression with a string kernel.

A text's *spectrum* is the set of its character n-grams of all lengths up to `MAX_NGRAM_LENGTH`, over lowercased
letters with one space between words. The kernel of two texts is the number of n-grams they share, divided by the
square root of the product of their n-gram counts (Ionescu, Popescu and Cahill, EMNLP 2014). One one-vs-rest regression
is fitted per language, using the kernel values against a few landmark texts as features (the Nystroem method).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set

from ledgermill.llm.batches import Batches, slice_batch, sorted_unique, sum_over_tasks
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.sampling import training_sample
from ledgermill.llm.words import to_code_points, build_letter_alphabet
from ledgermill.scratch import scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
TEXTS_PER_MATMUL = 64
NGRAMS_PER_MATMUL = 4096


def hash_ngrams(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct n-grams, or an empty array if it has no letters."""
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint64)
    codes = alphabet.take(to_code_points(f" {text} "))
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)].astype(np.uint64) + 1
    hashes = [codes]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append(hashes[-1][:-1] * NGRAM_HASH_MULTIPLIER + codes[length:])
    return sorted_unique(np.concatenate(hashes))


def _build_presence_vectors(
    texts: pa.Array, ngrams: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build normalized presence vectors over the `ngrams` that occur in at least one text.

    Return the vectors, the indices of those n-grams, and each text's distinct n-gram count.
    """
    spectra = [hash_ngrams(text, alphabet) for text in texts.to_pylist()]
    ngram_counts = np.array([len(spectrum) for spectrum in spectra])
    hashes = np.concatenate(spectra)
    indices = np.minimum(np.searchsorted(ngrams, hashes), len(ngrams) - 1)
    is_known = ngrams[indices] == hashes
    rows = np.repeat(np.arange(len(ngram_counts)), ngram_counts)[is_known]
    indices = indices[is_known]
    is_used = np.zeros(len(ngrams), bool)
    is_used[indices] = True
    used_indices = np.flatnonzero(is_used)
    columns = np.empty(len(ngrams), np.int32)
    columns[used_indices] = np.arange(len(used_indices))
    vectors = np.zeros((len(ngram_counts), len(used_indices)), np.float32)
    vectors[rows, columns[indices]] = (np.maximum(ngram_counts, 1) ** -0.5)[rows]
    return vectors, used_indices, ngram_counts


@dataclass(frozen=True)
class Landmarks:
    """The n-gram spectra of the landmark texts.

    `grams` contains the sorted n-gram hashes of all landmarks, `holds` is a bit-packed n-gram-by-landmark presence
    matrix, and `scales` contains each landmark's normalization factor.
    """

    grams: np.ndarray
    holds: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, spectra: list[np.ndarray]) -> "Landmarks":
        ngrams = sorted_unique(np.concatenate(spectra))
        presence_bits = np.zeros((len(ngrams), -(-len(spectra) // 8)), np.uint8)
        for i, spectrum in enumerate(spectra):
            presence_bits[np.searchsorted(ngrams, spectrum), i // 8] |= 128 >> i % 8
        return cls(
            ngrams,
            presence_bits,
            np.array([len(spectrum) for spectrum in spectra]) ** -0.5,
        )

    def _blocks(self, indices: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(indices), NGRAMS_PER_MATMUL):
            block = slice(start, start + NGRAMS_PER_MATMUL)
            yield block, np.unpackbits(
                self.holds[indices[block]], axis=1, count=len(self.scales)
            ).astype(np.float32)

    def kernel(self, texts: pa.Array, alphabet: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        vectors, used_indices, ngram_counts = _build_presence_vectors(
            texts, self.grams, alphabet
        )
        shared_counts = np.zeros((len(texts), len(self.scales)))
        for block, presence in self._blocks(used_indices):
            shared_counts += np.sign(vectors[:, block]) @ presence
        return (
            shared_counts * self.scales / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights such that `presence @ weights` equals `kernel @ coefficients`."""
        scaled = self.scales[:, None] * coefficients
        blocks = self._blocks(np.arange(len(self.grams)))
        return np.concatenate(
            [(presence @ scaled).astype(np.float32) for _, presence in blocks]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier whose `weights` have one row per sorted n-gram hash in `grams` and one column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def _slice_text_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from slice_batch(batch, "text", max_rows=TEXTS_PER_MATMUL)


def _iter_normal_equations(
    batches: Batches, landmarks: Landmarks, languages: list[str]
) -> Iterator[np.ndarray]:
    alphabet = build_letter_alphabet(digits=False)
    for batch in _slice_text_batches(batches):
        kernel = landmarks.kernel(batch["text"], alphabet)
        targets = np.eye(len(languages))[
            [languages.index(label) for label in batch["label"].to_pylist()]
        ]
        yield kernel.T @ np.hstack([kernel, targets])


def _select_landmark_texts(
    sample_df: DataFrame, rows_per_language: float, bytes_per_language: float
) -> pa.Table:
    """Select landmarks from a bounded sample: one text per language, plus as many more as the limits allow.

    Shorter texts are more likely to be selected.
    """
    language_window = Window.partitionBy("label").orderBy(
        col("turn") * col("size"), "text_hash"
    )
    row_number = F.row_number().over(language_window)
    running_bytes = F.sum("size").over(language_window)
    fits = (
        (row_number == 1)
        | (row_number <= rows_per_language) & (running_bytes <= bytes_per_language)
    ).alias("fits")
    selected_df = sample_df.join(
        broadcast(sample_df.select("text_hash", fits).filter("fits")),
        "text_hash",
        "left_semi",
    )
    return selected_df.select("text").toArrow().sort_by("text")


def train_language_model(
    docs: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
    max_landmarks: int = 512,
    max_landmark_bytes: int = 1 << 19,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows of `docs` that have a `doc_id`, a `lang` and at least one letter in their `text`.

    The regressions are fitted on a sample of at most `max_rows` whole texts and about `max_bytes`, drawn round-robin
    across languages. `max_landmarks` and `max_landmark_bytes` are split equally between languages, but each gets at
    least one landmark regardless of text length. The normal equations are summed on the executors. Duplicate texts
    count once, with the label of the first one sampled. Without training data, the model predicts `und` for every text.
    """
    docs = docs.filter(col("text").rlike(r"\p{L}"))
    alphabet = build_letter_alphabet(digits=False)
    with scratch_scope():
        sample_df = training_sample(
            docs, docs.selectExpr("doc_id", "lang AS label"), max_rows, max_bytes
        )
        if not (languages := sorted(sample_df.agg(collect_set("label")).first()[0])):
            return LanguageModel(
                [UNDETERMINED], np.zeros(1, np.uint64), np.zeros((1, 1), np.float32)
            )
        texts = _select_landmark_texts(
            sample_df,
            max_landmarks / len(languages),
            max_landmark_bytes / len(languages),
        )
        landmarks = Landmarks.of(
            [hash_ngrams(text, alphabet) for text in texts["text"].to_pylist()]
        )
        iter_equations = partial(
            _iter_normal_equations, landmarks=landmarks, languages=languages
        )
        sums = sum_over_tasks(
            sample_df.select("text", "label"),
            iter_equations,
            (texts.num_rows, texts.num_rows + len(languages)),
        )
    landmark_kernel = np.concatenate(
        [
            landmarks.kernel(batch["text"], alphabet)
            for batch in _slice_text_batches(texts.to_batches())
        ]
    )
    gram_matrix, moments = np.hsplit(sums, [texts.num_rows])
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * landmark_kernel, moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmarks.grams, landmarks.fold(coefficients))


def _predict_batches(batches: Batches, model: LanguageModel) -> Batches:
    alphabet = build_letter_alphabet(digits=False)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in _slice_text_batches(batches):
        vectors, used_indices, ngram_counts = _build_presence_vectors(
            batch["text"], model.grams, alphabet
        )
        language_scores = vectors @ model.weights[used_indices]
        label_indices = np.where(
            ngram_counts > 0, language_scores.argmax(axis=1), len(model.languages)
        )
        score = language_scores.max(axis=1).clip(0, 1).astype(np.float64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(label_indices),
                "score": score,
            }
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the highest-scoring language `lang_pred`, and its `score` for each row of `docs`.

    Predictions depend only on the text. Scores are clipped to [0, 1], and ties are broken by language name.
    Null texts and texts without letters are labeled `und` with a score of 0.
    """
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts_df.mapInArrow(
        partial(_predict_batches, model=model),
        "doc_id long, lang_pred string, score double",
    )
