"""Toxicity filtering with a convolutional classifier that scores whole texts, and per-language thresholds."""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ledgermill.llm import text_cnn
from ledgermill.llm.batches import (
    Batches,
    lengths_to_offsets,
    release_memory,
    slice_batch,
)
from ledgermill.llm.corpus import unpack_row_struct, sanitize_text
from ledgermill.llm.sampling import training_sample
from ledgermill.llm.stages import stored, stores_result
from ledgermill.llm.words import hash_words, build_letter_alphabet
from ledgermill.operators.skew import lookup_join
from ledgermill.scratch import scratch_scope

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 20
# Number of cross-validation folds used to get out-of-fold scores of the training texts for calibration.
FOLDS = 3
# F1 penalty per step away from the default threshold, divided by the number of texts in the minority class.
STEP_COST = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """The trained network and the `threshold` of each calibrated `lang`."""

    network: text_cnn.TextCnn
    thresholds: DataFrame


def _build_score_column(network: text_cnn.TextCnn) -> Column:
    @arrow_udf("double")
    def toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = build_letter_alphabet()
        for texts in arrays:
            for batch_slice in slice_batch(pa.record_batch({"text": texts}), "text"):
                yield pa.array(
                    network.scores(*hash_words(batch_slice["text"], alphabet))
                )
        release_memory()

    # Marked nondeterministic only to stop Spark from duplicating the UDF call in downstream filters.
    return toxicity.asNondeterministic()(sanitize_text())


def _collect_examples(
    batches: Batches,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Collect a sample's text hashes, word hashes and labels, sorted so the order is independent of partitioning."""
    alphabet, examples = build_letter_alphabet(), []
    for batch_slice in (
        part for batch in batches for part in slice_batch(batch, "text")
    ):
        word_hashes, offsets = hash_words(batch_slice["text"], alphabet)
        examples += zip(
            batch_slice["text_hash"].to_pylist(),
            np.split(word_hashes, offsets[1:-1]),
            batch_slice["label"].to_pylist(),
        )
    examples.sort(key=lambda example: example[0])
    text_hashes, texts, labels = (
        [example[field] for example in examples] for field in range(3)
    )
    return np.array(text_hashes, np.int64), texts, np.array(labels)


def _fit_network(sample: DataFrame, epochs: int) -> text_cnn.TextCnn:
    """Train the network in a single task, since gradient descent is sequential and the sample size is bounded."""

    def fit(batches: Batches) -> Batches:
        _, texts, labels = _collect_examples(batches)
        yield pa.record_batch(
            {"weights": [text_cnn.train(texts, labels, epochs).to_bytes()]}
        )

    rows = (
        sample.select("text_hash", "label", "text")
        .coalesce(1)
        .mapInArrow(fit, "weights binary")
        .collect()
    )
    return (
        text_cnn.TextCnn.from_bytes(rows[0].weights)
        if rows
        else text_cnn.train([], np.zeros(0), epochs)
    )


def _compute_out_of_fold_scores(sample: DataFrame, epochs: int) -> DataFrame:
    """Return each `text_hash` in the sample with its `fold_score` from a network trained on the other folds."""

    def score_folds(batches: Batches) -> Batches:
        text_hashes, texts, labels = _collect_examples(batches)
        label_order = labels.argsort(kind="stable")
        for fold in range(min(FOLDS, len(texts))):
            holdout_indices = label_order[fold::FOLDS]
            train_indices = np.setdiff1d(label_order, holdout_indices)
            network = text_cnn.train(
                [texts[i] for i in train_indices], labels[train_indices], epochs
            )
            scores = [
                network.scores(texts[i], lengths_to_offsets([len(texts[i])]))
                for i in holdout_indices
            ]
            yield pa.record_batch(
                {
                    "text_hash": text_hashes[holdout_indices],
                    "fold_score": np.concatenate(scores, dtype=float),
                }
            )
            release_memory()

    return (
        sample.select("text_hash", "label", "text")
        .coalesce(1)
        .mapInArrow(score_folds, "text_hash long, fold_score double")
    )


@stores_result
def calibrate(scored: DataFrame) -> DataFrame:
    """Select the `threshold` that maximizes F1 for each language, given rows of `lang`, `score` and `label`.

    Ties go to the threshold nearest 0.5. F1 is penalized by `STEP_COST` for moving away from 0.5, so languages with
    fewer texts are regularized more strongly towards it. Languages missing either label, and the null language, are
    omitted.
    """
    bucket = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = stored(
        scored.dropna(subset="lang")
        .groupBy("lang", "label", bucket.alias("step"))
        .count()
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    conditions = {
        "toxic": "label = 1",
        "clean": "label = 0",
        "flagged": "step >= cut",
        "caught": "step >= cut AND label = 1",
    }
    candidates = candidates.groupBy("lang", "cut").agg(
        *(
            expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    f1 = 2 * col("caught") / (col("toxic") + col("flagged"))
    distance = F.abs(col("cut") - DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    minority_count = least("toxic", "clean")
    rank_window = Window.partitionBy("lang").orderBy(
        STEP_COST * distance / minority_count - f1, distance, -col("cut")
    )
    return (
        candidates.filter(minority_count > 0)
        .select(
            "lang",
            (col("cut") / THRESHOLD_STEPS).alias("threshold"),
            row_number().over(rank_window).alias("rank"),
        )
        .filter("rank = 1")
        .drop("rank")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    epochs: int = 4,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (`doc_id`, `text`, `lang`) and `labels` (`doc_id`, `toxic`).

    Labels other than 0 and 1 are ignored. The network is trained on a sample of at most `max_rows` whole texts and
    about `max_bytes`. Thresholds are calibrated on all labels, using out-of-fold scores for the sampled texts and
    their duplicates. A text with conflicting labels is used once in training, with the label of the first copy
    sampled, and with both labels in calibration. If there are no labels, every text scores 0.25.
    """
    labels = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    outer_context = copy_context()
    with scratch_scope():
        sample = training_sample(docs, labels, max_rows, max_bytes)
        network = _fit_network(sample, epochs)
        fold_scores = stored(_compute_out_of_fold_scores(sample, epochs))
        scored = lookup_join(
            docs.select("doc_id", "text", "lang"), labels.distinct(), ["doc_id"]
        ).select(
            "lang",
            "label",
            xxhash64(sanitize_text()).alias("text_hash"),
            _build_score_column(network).alias("score"),
        )
        scored = scored.join(broadcast(fold_scores), "text_hash", "left")
        thresholds = outer_context.run(
            calibrate, scored.withColumn("score", coalesce("fold_score", "score"))
        )
    return ToxicityModel(network, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1, the language's `threshold` and a `rejected` flag to every row of `docs`.

    The score depends only on the text; a text without words gets the network's baseline score. Rows scoring at or
    above the threshold are rejected. A null or uncalibrated `lang` uses the default threshold of 0.5.
    """
    scored = docs.select(
        "lang",
        struct("*").alias("row"),
        _build_score_column(model.network).alias("score"),
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    output_columns = {
        "score": col("score"),
        "threshold": threshold,
        "rejected": col("score") >= threshold,
    }
    return unpack_row_struct(
        lookup_join(scored, model.thresholds, ["lang"], "left"), output_columns
    )
