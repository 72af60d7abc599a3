import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import jobs, text_cnn, toxicity
from ledgermill.llm.batches import lengths_to_offsets
from ledgermill.llm.toxicity import (
    ToxicityModel,
    calibrate,
    score_toxicity,
    train_toxicity,
)
from ledgermill.llm.words import hash_words, build_letter_alphabet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "snarfle", "βρωμούλι"]


def make_text_with_phrase(seed: int, phrase: str, num_words: int = 40) -> str:
    words = prose(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words), phrase)
    return " ".join(words)


def hash_texts(texts: list[str]) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(pa.array(texts), build_letter_alphabet())
    return np.split(word_hashes, offsets[1:-1])


def score_texts(network: text_cnn.TextCnn, texts: list[np.ndarray]) -> np.ndarray:
    return network.scores(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            make_text_with_phrase(seed, INSULTS[seed % 3])
            if seed % 4 == 0
            else prose(seed, 40)
        )
        for seed in range(500)
    ]
    return make_corpus_df(spark, texts), spark.range(400).selectExpr(
        "id AS doc_id", "if(id = 1, null, int(id % 4 = 0)) AS toxic"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_classifies_unlabelled_texts(labelled, model):
    predictions = (
        score_toxicity(labelled[0].filter("doc_id >= 400"), model)
        .select("doc_id", "rejected")
        .collect()
    )
    assert sorted(predictions) == [
        (doc_id, doc_id % 4 == 0) for doc_id in range(400, 500)
    ]


def test_edge_case_rows_are_accepted_and_long_texts_are_not_truncated(spark, model):
    long_text = prose(0, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} SNARFLE!", "grobnak", "grobnak"]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, texts, [*range(len(texts) - 2), None, None])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [row.rejected for row in rows] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [
        True
    ] * 3
    assert all(
        0 <= row.score <= 1 and row.threshold == 0.5 and row.label == "extra"
        for row in rows
    )
    assert rows[0].score == rows[1].score
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


def test_language_affects_threshold_but_not_score(spark, model):
    score = score_toxicity(make_corpus_df(spark, ["plain"]), model).first().score
    strict_model = ToxicityModel(
        model.network,
        spark.createDataFrame([("de", score)], "lang string, threshold double"),
    )
    rows = score_toxicity(
        make_corpus_df(spark, ["plain"] * 3, langs=["de", "en", None]), strict_model
    ).collect()
    assert [(row.score, row.rejected) for row in rows] == [
        (score, True),
        (score, False),
        (score, False),
    ]


def test_thresholds_are_calibrated_per_language(spark):
    language_cases = [
        ("low", 0.05, 0.3, 30),
        ("high", 0.72, 1.0, 30),
        ("clear", 0.0, 0.99, 30),
        ("rare", 0.7, 0.9, 5),
        ("single", 0.7, 0.9, 1),
        (None, 0.7, 0.9, 30),
    ]
    rows = [
        (lang, score, label)
        for lang, *scores, count in language_cases
        for label, score in enumerate(scores)
        for _ in range(count)
    ]
    thresholds_df = calibrate(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert dict(thresholds_df.collect()) == {
        "low": 0.3,
        "high": 0.75,
        "clear": 0.5,
        "rare": 0.75,
        "single": 0.5,
    }


@pytest.mark.parametrize("max_rows", [60, 20_000])
def test_calibration_uses_out_of_sample_scores_for_all_labels(
    spark, monkeypatch, max_rows
):
    # The labels are arbitrary, so a network can only predict one if it was trained on that text or a duplicate.
    docs_df = make_corpus_df(
        spark,
        [prose(seed % 150, 40) for seed in range(300)],
        langs=["en"] * 290 + ["de"] * 10,
    )
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    rows = []
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda scored_df: rows.extend(scored_df.collect()) or calibrate(scored_df),
    )
    thresholds_df = train_toxicity(docs_df, labels_df, max_rows).thresholds
    assert len(rows) == 300 and {row.lang for row in thresholds_df.collect()} == {
        "en",
        "de",
    }
    assert np.mean([(row.score >= 0.5) == row.label for row in rows]) < 0.62


def test_model_trained_without_labels_rejects_nothing(spark, labelled):
    docs_df, labels_df = labelled
    rows = score_toxicity(
        docs_df, train_toxicity(docs_df, labels_df.limit(0))
    ).collect()
    assert all(row.score == pytest.approx(0.25) and not row.rejected for row in rows)


def test_held_out_labels_do_not_leak_into_scores(labelled):
    docs_df, labels_df = labelled
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    assert (
        jobs.with_toxicity_scores(docs_df, labels_df).collect()
        == jobs.with_toxicity_scores(docs_df, flipped_df).collect()
    )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    labels = np.arange(700) % 2
    texts = hash_texts(
        [
            make_text_with_phrase(seed, "get lost" if label else "lost get", 6)
            for seed, label in enumerate(labels.tolist())
        ]
    )
    network = text_cnn.train(texts[:600], labels[:600], epochs=40)
    assert ((score_texts(network, texts[600:]) >= 0.5) == labels[600:]).mean() >= 0.95


def test_batched_convolution_matches_naive_implementation():
    texts = hash_texts(
        [make_text_with_phrase(seed, INSULTS[0], 1 + seed) for seed in range(12)]
        + ["", "one", "two words"]
    )
    network = text_cnn.train(texts, np.arange(len(texts)) % 2, epochs=1)
    widths = np.repeat(text_cnn.FILTER_WIDTHS, text_cnn.FILTERS_PER_WIDTH)
    num_buckets = 2**text_cnn.HASH_BITS
    for text, score in zip(texts, score_texts(network, texts), strict=True):
        embeddings = [
            network.table[[word % num_buckets, (word >> 32) % num_buckets]].min(axis=0)
            for word in text.tolist()
        ]
        logit = float(network.bias[0])
        for filter_idx, width in enumerate(widths):
            responses = []
            for start in range(1 - text_cnn.MAX_FILTER_WIDTH, len(text)):
                offsets = [
                    offset for offset in range(width) if 0 <= start + offset < len(text)
                ]
                responses.append(
                    sum(
                        network.filters[offset, filter_idx] @ embeddings[start + offset]
                        for offset in offsets
                    )
                )
            logit += network.weights[filter_idx] * max(
                max(responses) + network.filter_biases[filter_idx], 0
            )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_thresholds_match_naive_grid_search(spark):
    rng, rows, expected = random.Random(0), [], {}
    for lang in range(12):
        labels = [0, 1, *rng.choices([0, 0, 1], k=lang**2)]
        scored = [
            (min(max(rng.gauss(0.1 + lang / 25 + 0.3 * label, 0.15), 0.0), 1.0), label)
            for label in labels
        ]
        rows += [(str(lang), *pair) for pair in scored]
        candidates = []
        minority_count = min(labels.count(0), labels.count(1))
        for step in range(1, 20):
            flagged = [label for score, label in scored if score >= step / 20]
            f1 = 2 * sum(flagged) / (sum(labels) + len(flagged))
            candidates.append(
                (
                    toxicity.STEP_COST * abs(step - 10) / minority_count - f1,
                    abs(step - 10),
                    -step,
                )
            )
        expected[str(lang)] = -min(candidates)[2] / 20
    thresholds_df = calibrate(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert dict(thresholds_df.collect()) == expected and len(set(expected.values())) > 3


def test_gradients_match_finite_differences():
    texts = hash_texts([prose(seed, 9) for seed in range(6)] + [""])
    labels = np.arange(7) % 2
    rng = np.random.default_rng(0)
    network = text_cnn.train([], labels[:0], epochs=1)
    network.table, network.weights = rng.standard_normal(
        network.table.shape, np.float32
    ), rng.normal(0, 0.2, 24)
    network.filter_biases += 0.1

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            params[index] += step
            losses.append(
                -np.log(np.abs(1 - labels - score_texts(network, texts))).mean()
            )
        return (losses[0] - losses[1]) / 2e-3

    layer_grads, table_indices, sparse_grads = network.gradients(texts, labels)
    table_grad = np.zeros(network.table.shape)
    np.add.at(table_grad, table_indices, sparse_grads)
    for params, gradient in zip(
        [*network.layers(), network.table], [*layer_grads, table_grad]
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(params, max_index) == pytest.approx(
            gradient[max_index], rel=0.02
        )


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scores_df = jobs.toxicity_scores(spark, data_dir)
    assert scores_df.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.6
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.02
    )
