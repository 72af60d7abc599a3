import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import jobs, quality
from ledgermill.llm.quality import (
    BAD,
    GOOD,
    RULES,
    assess_quality,
    fit_label_model,
    compute_text_signals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "👍",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\v",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "x\nx\r\nx\n \n ",
        prose(0, 150_000),
        "la " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    result_df = compute_text_signals(
        with_conflicting_columns(make_corpus_df(spark, texts))
    ).select("doc_id", *BASE_COUNTS)
    assert_same_rows(
        result_df,
        [
            (doc_id, *compute_base_counts(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_additional_signals_match_hand_computed_values(spark):
    actual = (
        compute_text_signals(
            make_corpus_df(spark, ["BUY NOW now now!\nIt's well-known, 42 #1\n\nÉté."])
        )
        .first()
        .asDict()
    )
    expected = {
        "n_lines": 3,
        "n_ended_lines": 2,
        "n_letters": 27,
        "n_odd_words": 2,
        "n_capital_words": 2,
        "n_distinct_words": 9,
    }
    assert expected.items() <= actual.items()


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((30_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 5)) < 0.7)
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    predictions = np.array([model.posterior(row) >= 0.5 for row in votes.tolist()])
    assert (predictions == (true_labels[:, 0] > 0)).mean() > (
        (votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)
    ).mean()


def test_single_negative_vote_does_not_reject_and_base_thresholds_are_exact(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(count))

    unpunctuated = "\n".join(prose(seed, 30) for seed in range(3))
    # Synthetic spam.
    spam = [prose(seed, 80).upper().replace(" ", "$$$ ") for seed in range(20)]
    texts = [
        unpunctuated,
        make_distinct_words(49),
        make_distinct_words(50),
        "lala " * 30 + make_distinct_words(30),
        "lala " * 31 + make_distinct_words(30),
        None,
        spam[0],
    ]
    texts += spam + [f"{prose(seed, 80)}." for seed in range(100)]
    assessed_df, _ = assess_quality(
        make_corpus_df(spark, texts, [*range(len(texts) - 2), None, None])
    )
    rows_by_id = {row.doc_id: row for row in assessed_df.collect()}
    assert [rows_by_id[doc_id].base_failed for doc_id in range(7)] == [
        False,
        True,
        False,
        False,
        True,
        True,
        False,
    ]
    assert [rows_by_id[doc_id].kept for doc_id in (0, 1, 2, 4, 5, 6, None)] == [
        True,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert rows_by_id[0].votes.count(BAD) == 1 and rows_by_id[5].votes == [0] * len(
        RULES
    )


def compute_reference_posteriors(votes: np.ndarray) -> np.ndarray:
    """Compute posteriors with row-level expectation-maximisation, without aggregating vote patterns or using log space."""
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(500):
        joint = {}
        for label, posterior in ((GOOD, p_good), (BAD, 1 - p_good)):
            prior, expected_count = quality.PRIOR_VOTES[label], posterior.sum()
            smoothed_counts = sum(
                (votes == vote) * (count + posterior @ (votes == vote))
                for vote, count in prior.items()
            )
            joint[label] = (quality.PRIOR_TEXTS[label] + expected_count) * (
                smoothed_counts / (sum(prior.values()) + expected_count)
            ).prod(axis=1)
        p_good = joint[GOOD] / (joint[GOOD] + joint[BAD])
    return p_good


def test_scores_and_verdicts_match_brute_force_with_duplicate_rows_and_score_at_threshold(
    spark,
):
    # Synthetic corruptions that degrade text quality.
    corruptions = [
        str,
        str.upper,
        lambda text: text.replace(" ", " #1 "),
        lambda text: text.upper().replace("E", "$3"),
    ]
    texts = [
        corruptions[seed % 4](prose(seed, 40 + seed) + "." * (seed % 3))
        for seed in range(60)
    ]
    docs_df = make_corpus_df(spark, texts + [texts[59]] * 20, [*range(60), *[59] * 20])
    threshold = assess_quality(docs_df)[0].filter("doc_id = 57").first().quality
    rows = assess_quality(docs_df, threshold=threshold)[0].collect()
    expected = compute_reference_posteriors(np.array([row.votes for row in rows]))
    assert len(rows) == 80 and [row.quality for row in rows] == pytest.approx(
        expected, abs=1e-5
    )
    assert [row.kept for row in rows] == [
        row.n_words >= 50 and row.quality >= threshold for row in rows
    ]
    assert {row.kept for row in rows if row.doc_id == 57} == {True} and min(
        expected
    ) < threshold


def test_empty_input(spark):
    assessed_df, model = assess_quality(make_corpus_df(spark, []))
    assert assessed_df.collect() == [] and model.good_share == 0.8


def test_job_agrees_with_held_out_labels_without_python_udfs(spark, python_steps):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = jobs.quality_verdicts(spark, data_dir)
    assert result_df.dtypes[:8] == [
        *((name, "bigint") for name in ["doc_id", *BASE_COUNTS]),
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    rows = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet").toDF(
            "doc_id", "good", "toxic"
        ),
        "doc_id",
    ).collect()
    assert (
        np.mean([row.kept == row.good for row in rows if not row.base_failed]) >= 0.98
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert python_steps(result_df) == []
