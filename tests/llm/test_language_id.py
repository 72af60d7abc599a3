import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import jobs
from ledgermill.llm.corpus import read_documents
from ledgermill.llm.language_id import (
    Landmarks,
    LanguageModel,
    identify_languages,
    hash_ngrams,
    train_language_model,
)
from ledgermill.llm.words import build_letter_alphabet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

LANGUAGES = sorted(SYLLABLES)


def kernel(rows: list[str], columns: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + length]
            for length in range(1, 5)
            for i in range(len(normalized) - length + 1)
        }

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, columns)
            ]
            for a in map(extract_ngrams, rows)
        ]
    )


def test_kernel_matches_brute_force():
    alphabet = build_letter_alphabet(digits=False)
    landmarks = [prose(seed, 20, "de") for seed in range(11)]
    texts = ["Ä, 12 b!", prose(50, 90, "de")]
    actual = Landmarks.of([hash_ngrams(text, alphabet) for text in landmarks]).kernel(
        pa.array(texts), alphabet
    )
    assert actual == pytest.approx(kernel(texts, landmarks))


def test_model_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    langs = LANGUAGES * 8
    train_texts, test_texts = (
        [prose(base_seed + seed, 12, lang) for seed, lang in enumerate(langs)]
        for base_seed in (0, 100)
    )
    expected_scores = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.5 * np.eye(24), np.tile(np.eye(3), (8, 1))
    )
    model = train_language_model(
        make_corpus_df(spark, train_texts, langs=langs), ridge=0.5
    )
    rows = sorted(
        identify_languages(make_corpus_df(spark, test_texts), model).collect()
    )
    assert [row.lang_pred for row in rows] == langs
    assert [row.score for row in rows] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_handles_rare_languages_edge_cases_and_long_texts(spark):
    langs = ["en"] * 300 + ["de"] * 40 + ["el"] * 3
    train_df = make_corpus_df(
        spark,
        [prose(seed, 30, lang) for seed, lang in enumerate(langs)]
        + [None, "12", "abc"],
        langs=[*langs, "xx", "xx", None],
    )
    model = train_language_model(
        with_conflicting_columns(train_df.union(train_df)),
        max_rows=100,
        max_landmarks=24,
    )
    assert model.languages == LANGUAGES
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 300_000 + prose(999, 9, "el"),
        prose(999, 100_000, "de"),
    ]
    rows = identify_languages(
        with_conflicting_columns(make_corpus_df(spark, texts, [None] * len(texts))),
        model,
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        assert (
            (row.lang_pred in LANGUAGES and 0 <= row.score <= 1)
            if re.search(r"[^\W\d]", text or "")
            else row[1:] == ("und", 0)
        )
    assert [row.lang_pred for row in rows[-2:]] == ["el", "de"]
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("max_landmark_bytes", [1 << 19, 3000])
def test_language_with_only_long_texts_gets_landmarks_among_many_short_texts(
    spark, max_landmark_bytes
):
    langs = LANGUAGES * 400
    word_counts = {"de": 30, "en": 30, "el": 400}
    texts = [prose(seed, word_counts[lang], lang) for seed, lang in enumerate(langs)]
    model = train_language_model(
        make_corpus_df(spark, texts[:900], langs=langs[:900]),
        max_landmark_bytes=max_landmark_bytes,
    )
    rows = sorted(
        identify_languages(make_corpus_df(spark, texts[900:]), model).collect()
    )
    assert [row.lang_pred for row in rows] == langs[900:]


def test_language_ties_are_broken_alphabetically(spark):
    ngram_hashes = hash_ngrams("abc", build_letter_alphabet(digits=False))
    model = LanguageModel(
        ["aa", "bb", "cc"],
        ngram_hashes,
        np.tile(np.float32([0, 0.125, 0.125]), (len(ngram_hashes), 1)),
    )
    assert (
        identify_languages(make_corpus_df(spark, ["abc"]), model).first().lang_pred
        == "bb"
    )


def test_empty_training_set_predicts_undetermined(spark):
    assert identify_languages(
        make_corpus_df(spark, ["words"]),
        train_language_model(make_corpus_df(spark, [])),
    ).collect() == [(0, "und", 0)]


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = jobs.predicted_languages(spark, data_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = result_df.join(
        read_documents(spark, data_dir).select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
