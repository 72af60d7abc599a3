"""Tests for how semantic search distributes its work. All texts are synthetic."""

import random

import numpy as np

from ledgermill.learning import semantic_search
from ledgermill.learning.semantic_search import search_passages
from ledgermill.operators import skew
from tests.support import assert_same_rows, collect_plan_metrics, table


def generate_filing_texts(num_files: int, num_lines: int) -> list[dict]:
    rng = random.Random(0)
    vocabulary = [first + second for first in "abcdefgh" for second in "klmnop"]
    texts = (
        "\n".join(" ".join(rng.sample(vocabulary, 16)) for _ in range(num_lines))
        for _ in range(num_files)
    )
    return [{"file_name": str(i), "text": text} for i, text in enumerate(texts)]


def test_vectors_are_not_shuffled_per_passage_even_without_broadcast(
    spark, monkeypatch
):
    captured_dfs = []
    original_materialize = semantic_search.materialize
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        semantic_search,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    result_df = search_passages(
        table(spark, "filing_texts", generate_filing_texts(20, 200)), {"first": "ak bl"}
    )
    vector_bytes = 8 * semantic_search.MAX_DIMENSIONS
    assert (
        max(
            sum(collect_plan_metrics(df, "shuffleBytesWritten"))
            for df in [*captured_dfs, result_df]
        )
        < 4000 * vector_bytes / 2
    )


def test_results_are_independent_of_block_size(spark, monkeypatch):
    texts_df = table(spark, "filing_texts", generate_filing_texts(6, 600))
    queries = {"first": "ak bl", "unknown": "zebra"}
    expected = search_passages(texts_df, queries).collect()
    monkeypatch.setattr(semantic_search, "USES_PER_BLOCK", 3000)
    assert len(expected) == 6 * 3
    assert_same_rows(search_passages(texts_df, queries), expected)


def test_similarity_is_half_the_lexical_cosine_without_latent_components(
    spark, monkeypatch
):
    texts_df = table(spark, "filing_texts", [{"file_name": "a", "text": "red fox\nx"}])
    monkeypatch.setattr(
        semantic_search, "_gram_matrix", lambda _, width: np.zeros((width, width))
    )
    result_df = search_passages(texts_df, {"animal": "fox"})
    assert_same_rows(
        result_df, [("a", "animal", 1, 0, round(0.5**0.5 / 2, 6), "red fox")]
    )
