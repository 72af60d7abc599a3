import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermill.llm import decontamination, jobs
from ledgermill.llm.corpus import read_benchmark
from ledgermill.llm.decontamination import drop_contaminated, find_leaks
from ledgermill.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Vocabulary,
    fit_latent_space,
    encode_words,
)
from ledgermill.llm.leak_checks import SHARED_PASSAGE, clause_lcs_score, lcs_length
from ledgermill.llm.words import build_letter_alphabet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


def benchmark(spark, items: list):
    return spark.createDataFrame(
        pa.table(
            {
                "item_id": pa.array(range(len(items)), pa.int64()),
                "text": pa.array(items, pa.string()),
            }
        )
    )


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, 50 + seed % 16)} {passage} {prose(-seed, 40)}"


@given(
    st.lists(st.integers(1, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    lengths = [0] * (len(right) + 1)
    for left_term in left:
        prev_row = lengths[:]
        for j, right_term in enumerate(right):
            lengths[j + 1] = (
                prev_row[j] + 1
                if left_term == right_term
                else max(prev_row[j + 1], lengths[j])
            )
    assert lcs_length(left, right) == lengths[-1]


def brute_force_best_split_score(left: list, right: list) -> int:
    best_scores = [2]
    for end in range(1, len(left) + 1):
        best_scores.append(
            max(
                best_scores[start] - 2 + lcs_length(left[start:end], right)
                for start in range(end)
            )
        )
    return best_scores[-1] if left else 0


@given(
    st.lists(st.integers(1, 12), max_size=20), st.lists(st.integers(0, 12), max_size=30)
)
def test_clause_lcs_score_matches_brute_force_best_split(left, right):
    assert clause_lcs_score(
        left, np.array(right), cut_words=2
    ) == brute_force_best_split_score(left, right)


def test_randomised_svd_matches_dense_svd(spark):
    rng, num_terms = np.random.default_rng(0), 41
    topics = rng.choice(4, (600, 1), p=[0.4, 0.3, 0.2, 0.1])
    passages = (
        (10 * topics + rng.integers(1, 11, (600, PASSAGE_WORDS)))
        * (rng.random((600, PASSAGE_WORDS)) < 0.9)
    ).astype("<u4")
    texts_df, queries_df = (
        spark.createDataFrame(
            pa.table(
                {
                    "words": [
                        text.tobytes() for text in np.split(subset, len(subset) // 5)
                    ]
                }
            )
        )
        for subset in (passages[:590], passages[590:])
    )
    space = fit_latent_space(
        texts_df, queries_df, Vocabulary(np.arange(1, num_terms)), rank=12, passes=3
    )
    counts = np.stack(
        [np.bincount(passage, minlength=num_terms) for passage in passages]
    )
    assert space.idf[1:] == pytest.approx(
        np.log(602 / ((counts > 0).sum(axis=0) + 1))[1:]
    )
    matrix = (counts > 0) * space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[590:] *= np.sqrt(59)
    _, singular_values, vectors = np.linalg.svd(matrix)
    assert space.singular_values[:4] == pytest.approx(singular_values[:4], rel=0.01)
    assert np.abs(vectors[:4] @ space.vectors[:, :4]).diagonal() == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("block_words", [1 << 16, 7000])
def test_detects_quotes_and_rewordings_without_false_positives(spark, block_words):
    items = [prose(9000 + i, 14 + i % 50) for i in range(400)]
    quoted = [
        embed_in_prose(i, item.upper().replace(" ", ",\n"))
        for i, item in enumerate(items[:150])
    ]
    reworded = [
        embed_in_prose(i, replace_random_words(items[i], i, len(items[i].split()) // 5))
        for i in range(150, 300)
    ]
    reordered = [
        embed_in_prose(i, " ".join(sorted(items[i].split()))) for i in range(330, 350)
    ]
    texts = quoted + reworded + reordered + [prose(i, 300) for i in range(400, 700)]
    leaks = find_leaks(
        make_corpus_df(spark, texts), benchmark(spark, items), block_words=block_words
    ).collect()
    assert all(leak.doc_id == leak.item_id < 300 for leak in leaks)
    assert {leak.doc_id for leak in leaks if leak.lcs_share == 1} == set(range(150))
    assert len(leaks) >= 150 + 0.95 * 150


def test_detects_all_borderline_matches_in_full_block(spark):
    # Synthetic rewordings: keep just enough words to match, including the last five, and replace the rest with words from other items.
    rng = random.Random(0)
    items = [
        [f"w{rng.randrange(20_000)}" for _ in range(15 + i % 45)] for i in range(2000)
    ]
    vocabulary = sorted({word for item in items for word in item})
    texts = []
    for i, item in enumerate(items[:300]):
        replaced_positions = rng.sample(
            range(len(item) - 5), (5 if i % 2 else 3) * len(item) // 10
        )
        reworded = [
            rng.choice(vocabulary) if pos in replaced_positions else word
            for pos, word in enumerate(item)
        ]
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(60))
            + reworded
            + rng.choices(vocabulary, k=40)
        )
    leaks_df = find_leaks(
        make_corpus_df(spark, [*map(" ".join, texts)]),
        benchmark(spark, [*map(" ".join, items)]),
    )
    expected = []
    for i, (item, text) in enumerate(zip(items, texts)):
        span_length = 16 + max(len(item), 16) + 2 * (len(item) // 4 + 2)
        lcs_lengths = [
            lcs_length(item, text[start : start + span_length])
            for start in range(len(text))
        ]
        evidence = "subsequence" if 10 * max(lcs_lengths) >= 7 * len(item) else "answer"
        expected.append(
            (
                i,
                i,
                evidence,
                max(lcs_lengths) / len(item),
                lcs_lengths.index(max(lcs_lengths)),
            )
        )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "evidence", "lcs_share", "first_word"),
        expected,
    )


def test_detects_minimum_length_excerpt_at_every_offset_but_not_shorter(spark):
    item = [f"word{pos}" for pos in range(60)]
    quotes = [
        item[offset : offset + num_words]
        for num_words in (13, 12)
        for offset in range(48)
    ]
    texts = [embed_in_prose(i, " ".join(quote)) for i, quote in enumerate(quotes)]
    leaks_df = find_leaks(
        make_corpus_df(spark, texts), benchmark(spark, [" ".join(item)])
    )
    assert_same_rows(
        leaks_df.select("doc_id", "evidence"),
        [(offset, "excerpt") for offset in range(48)],
    )


def test_reports_subsequence_answer_and_excerpt_evidence(spark):
    question = prose(9001, 40)
    long_item = prose(9002, 400)
    items_df = spark.createDataFrame(
        [(1, question, "Forty two."), (2, long_item, None)],
        "item_id int, text string, answer string",
    )
    partial_question = " ".join(
        word if pos < 8 or pos % 2 else "other"
        for pos, word in enumerate(question.split())
    )
    texts = [
        embed_in_prose(1, question),
        embed_in_prose(2, f"{partial_question}? It is forty-two"),
        embed_in_prose(3, partial_question),
        embed_in_prose(4, " ".join(long_item.split()[200:230])),
    ]
    leaks = sorted(
        find_leaks(
            make_corpus_df(spark, texts + [prose(seed, 200) for seed in range(10, 60)]),
            items_df,
        ).collect()
    )
    assert [(leak.doc_id, leak.item_id, leak.evidence) for leak in leaks] == [
        (0, 1, "subsequence"),
        (1, 1, "answer"),
        (3, 2, "excerpt"),
    ]
    assert (
        leaks[0].first_word <= 51
        and 91 <= leaks[0].end_word
        and not leaks[0].has_answer
    )


def shuffle_clauses(item: str, num_clauses: int, seed: int) -> str:
    """Split the item into `num_clauses` clauses and reverse them (odd seed) or rotate them (even seed)."""
    words = item.split()
    clauses = [
        words[start:end]
        for start, end in pairwise(
            len(words) * i // num_clauses for i in range(num_clauses + 1)
        )
    ]
    order = (
        [*range(num_clauses)][::-1]
        if seed % 2
        else [*range(num_clauses // 2, num_clauses), *range(num_clauses // 2)]
    )
    return " ".join(word for i in order for word in clauses[i])


def brute_force_best_match(
    text: list[str], item: list[str], is_similar
) -> tuple | None:
    """Return the best match's evidence type and LCS share, or None, by checking every span, excerpt and window."""
    if sum(map(set(text).__contains__, item)) < 8:
        return None
    min_lcs = max(-(-7 * len(item) // 10), 8)
    min_lcs_with_answer = max(-(-len(item) // 2), 8)
    span_length = 16 + max(len(item), 16) + 2 * (len(item) // 4 + 2)
    matches = []

    def contains_answer(span: list[str]) -> bool:
        return f" {' '.join(item[-5:])} " in f" {' '.join(span)} "

    def contains_excerpt(span: list[str]) -> bool:
        passages = (item[pos : pos + 16] for pos in range(len(item)))
        candidates = (passage for passage in passages if lcs_length(passage, span) > 12)
        return any(
            lcs_length(candidate, span[pos : pos + 48]) > 12
            for candidate in candidates
            for pos in range(len(span))
        )

    for start in range(len(text)):
        if (score := lcs_length(item, text[start : start + span_length])) >= min_lcs:
            matches.append((score, -start, "subsequence"))
        elif score >= min_lcs_with_answer and contains_answer(
            text[start : start + span_length + 21]
        ):
            matches.append((score, -start, "answer"))
        elif score >= 8 and contains_excerpt(
            text[start : start + max(span_length, 48)]
        ):
            matches.append((score, -start, "excerpt"))
    for window_start in (
        [] if matches else filter(is_similar, range(0, max(len(text) - 16, 1), 16))
    ):
        span = text[max(window_start - len(item), 0) : window_start + 32 + len(item)]
        if (score := brute_force_best_split_score(item, span)) >= (
            min_lcs_with_answer if contains_answer(span) else min_lcs
        ):
            matches.append((score, -window_start, "paraphrase"))
    return (max(matches)[2], max(matches)[0] / len(item)) if matches else None


BENCHMARK_ITEMS = [prose(9000 + i, 15 + i) for i in range(45)]
PERTURBATIONS = [
    lambda item, seed: shuffle_clauses(item, max(3, len(item.split()) // 9), seed),
    lambda item, seed: replace_random_words(
        shuffle_clauses(item, 3, seed), seed, seed % 6
    ),
    lambda item, seed: replace_random_words(
        item, seed, len(item.split()) * (seed % 7) // 12
    ),
    lambda item, seed: " ".join(item.split()[seed % 5 :][: 11 + seed % 4]),
    lambda item, seed: " ".join(
        word
        for pos, word in enumerate(item.split(), -len(item.split()))
        if pos > -6 or pos % 2
    ),
]
PERTURBED_TEXTS = [
    embed_in_prose(seed, perturb(item, seed))
    for perturb in PERTURBATIONS
    for seed, item in enumerate(BENCHMARK_ITEMS)
]


@pytest.fixture(scope="module")
def changed_leaks(spark) -> tuple[list, LatentSpace]:
    """Return the leaks detected in the perturbed texts and the latent space fitted during detection."""
    spaces, original_fit = [], fit_latent_space
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            decontamination,
            "fit_latent_space",
            lambda *args: spaces.append(original_fit(*args)) or spaces[0],
        )
        return (
            find_leaks(
                make_corpus_df(spark, PERTURBED_TEXTS),
                benchmark(spark, BENCHMARK_ITEMS),
            ).collect(),
            spaces[0],
        )


def test_leaks_match_brute_force_for_all_document_item_pairs(changed_leaks):
    (leaks, space), alphabet, expected = changed_leaks, build_letter_alphabet(), []

    def embed_windows(words: list[str]) -> np.ndarray:
        terms = space.vocabulary.terms(
            encode_words(pa.array([" ".join(words)]), alphabet)[0]
        )
        passages = [
            space.term_vectors[list({*terms[pos : pos + 16]})].sum(axis=0)
            for pos in range(0, len(terms), 16)
        ]
        sums = np.array(
            [first + second for first, second in pairwise(passages)] or passages
        )
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)

    texts, items = (
        [text.split() for text in dataset]
        for dataset in (PERTURBED_TEXTS, BENCHMARK_ITEMS)
    )
    item_embeddings = [embed_windows(item) for item in items]
    for doc_id, (text, doc_embeddings) in enumerate(
        zip(texts, map(embed_windows, texts))
    ):
        for item_id, item in enumerate(items):
            similar_offsets = {
                16 * window
                for window in np.flatnonzero(
                    (doc_embeddings @ item_embeddings[item_id].T).max(axis=1) >= 0.6
                )
            }
            if best_match := brute_force_best_match(
                text, item, similar_offsets.__contains__
            ):
                expected.append((doc_id, item_id, *best_match))
    assert {row[2] for row in expected} == {
        "subsequence",
        "answer",
        "excerpt",
        "paraphrase",
    }
    assert_same_rows(
        [(leak.doc_id, leak.item_id, leak.evidence, leak.lcs_share) for leak in leaks],
        expected,
    )
    for leak in leaks:
        span_embeddings = embed_windows(
            texts[leak.doc_id][
                leak.first_word // 16 * 16 : -(-leak.end_word // 16) * 16
            ]
        )
        assert leak.cosine == pytest.approx(
            (span_embeddings @ item_embeddings[leak.item_id].T).max(), abs=1e-5
        )


def test_latent_space_detects_reordered_clauses(spark, changed_leaks, monkeypatch):
    def recall(leaks: list) -> float:
        return sum(leak.doc_id == leak.item_id for leak in leaks) / len(BENCHMARK_ITEMS)

    leaks, space = changed_leaks
    zeroed_space = LatentSpace(
        space.vocabulary, space.idf, space.singular_values, 0 * space.vectors
    )
    monkeypatch.setattr(decontamination, "fit_latent_space", lambda *_: zeroed_space)
    baseline_leaks = find_leaks(
        make_corpus_df(spark, PERTURBED_TEXTS), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert recall(leaks) >= 0.95 and recall(baseline_leaks) < 0.7
    assert {leak[:8] for leak in baseline_leaks} == {
        leak[:8] for leak in leaks if leak.evidence != "paraphrase"
    }


def test_results_are_independent_of_block_and_lane_size_and_input_is_scanned_once(
    spark, changed_leaks
):
    docs_df = make_corpus_df(spark, PERTURBED_TEXTS)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(batch.num_rows) or batch for batch in batches),
        docs_df.schema,
    )
    leaks = sorted(
        find_leaks(
            instrumented_df,
            benchmark(spark, BENCHMARK_ITEMS),
            block_words=100,
            lane_bytes=9000,
        ).collect()
    )
    assert leaks == [
        pytest.approx(tuple(leak), abs=1e-6) for leak in sorted(changed_leaks[0])
    ]
    assert rows_read.value == len(PERTURBED_TEXTS)


def test_handles_shared_instructions_templates_duplicates_and_short_items(spark):
    instruction = prose(8000, 18)
    template = prose(8001, 20)
    duplicate_item = prose(8002, 20)
    items = [f"{instruction} q{i} {prose(8100 + i, 11)}" for i in range(200)]
    items += (
        [f"{template} city{i}" for i in range(50)]
        + [duplicate_item] * 30
        + ["Yes.", "It is"]
    )
    texts = [embed_in_prose(seed, instruction) for seed in range(100)]
    texts += [
        embed_in_prose(0, items[7]),
        embed_in_prose(1, items[207]),
        embed_in_prose(2, duplicate_item),
        "well yes it is so",
    ]
    docs_df, items = make_corpus_df(spark, texts), benchmark(spark, items)
    expected = [(doc_id, 0, 200, "shared_passage") for doc_id in range(101)] + [
        (101, 200, 50, "shared_passage")
    ]
    expected += [
        (100, 7, 1, "subsequence"),
        (101, 207, 1, "subsequence"),
        (102, 250, 30, "subsequence"),
    ]
    leaks_df = find_leaks(docs_df, items).select(
        "doc_id", "item_id", "n_items", "evidence"
    )
    assert_same_rows(leaks_df, [*expected, (103, 280, 2, "short_item")])
    assert {row.doc_id for row in drop_contaminated(docs_df, items).collect()} == {
        *range(100),
        103,
    }
    assert {
        row.doc_id
        for row in drop_contaminated(docs_df, items, [SHARED_PASSAGE]).collect()
    } == {102, 103}


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = prose(9001, 30)
    long_text = prose(0, 150_000)
    clean_rows = [
        *zip(range(100, 200), EDGE_CASE_TEXTS),
        (1, long_text),
        (2, "same id, clean text"),
        (None, "no id"),
    ]
    contaminated_rows = [
        (2, item),
        (2, item),
        (None, item),
        (3, f"{long_text} {item}"),
        (4, embed_in_prose(4, "what does zorblax quindle mean")),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark,
            [text for _, text in clean_rows + contaminated_rows],
            [doc_id for doc_id, _ in clean_rows + contaminated_rows],
        )
    )
    result_df = drop_contaminated(
        docs_df,
        benchmark(
            spark, [None, "", "?!", item, item, "What does zorblax quindle mean?"]
        ),
    )
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables(spark):
    assert (
        find_leaks(make_corpus_df(spark, []), benchmark(spark, ["some item"])).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_corpus_df(spark, ["some text"]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_finds_exactly_the_quoted_items_in_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    items = read_benchmark(spark, data_dir).collect()
    expected = [
        (doc_id, item.item_id)
        for doc_id, text in load_sample_texts(data_dir).items()
        for item in items
        if item.text in text
    ]
    assert expected
    assert_same_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )
