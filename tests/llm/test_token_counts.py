import random

import pytest
from pyspark.sql import functions as F

from ledgermill.llm import jobs
from ledgermill.llm.encoding import Encoder, resolve_tokenizer_path
from ledgermill.llm.token_counts import (
    SECTIONS_TYPE,
    count_section_tokens,
    count_split_tokens,
    with_field_sections,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(resolve_tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_token_counts_for_random_sections_match_nested_loop_join(spark, encoder, rule):
    rng = random.Random(0)
    tokenizer = encoder.tokenizer()
    rows = []
    expected = []
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(prose(seed, 12, lang) for seed in range(10) for lang in ("en", "el")),
        ]
    ):
        sections = [
            ("part", rng.randrange(-3, 50), rng.randrange(-3, 90)) for _ in range(8)
        ]
        rows.append((doc_id, text, sections))
        tokens = [
            range(*span)
            for span in tokenizer.encode(text or "", add_special_tokens=False).offsets
        ]
        anchor_offsets = [
            token[{"first": 0, "middle": (len(token) - 1) // 2, "last": -1}[rule]]
            for token in tokens
        ]
        for section_index, (name, start, end) in enumerate(sections):
            num_crossing = sum(
                0 < sum(start <= offset < end for offset in token) < len(token)
                for token in tokens
            )
            expected.append(
                (
                    doc_id,
                    section_index,
                    name,
                    start,
                    end,
                    sum(start <= offset < end for offset in anchor_offsets),
                    num_crossing,
                    len(tokens),
                )
            )
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {SECTIONS_TYPE}"
    ).coalesce(2)
    assert_same_rows(count_section_tokens(docs_df, encoder, rule), expected)


def test_rule_determines_section_of_token_crossing_field_separator(spark, encoder):
    fields_df = spark.createDataFrame(
        [(1, "Hello", None, "world")],
        "doc_id long, title string, note string, text string",
    )
    docs_df = with_field_sections(fields_df, ["title", "note", "text"], separator=" ")
    assert docs_df.first().text == "Hello  world"

    def collect_counts(rule: str) -> list:
        return (
            count_section_tokens(docs_df, encoder, rule)
            .select("name", "n_tokens", "n_crossing")
            .collect()
        )

    assert collect_counts("first") == [("title", 2, 0), ("note", 1, 1), ("text", 0, 1)]
    assert collect_counts("middle") == [("title", 2, 0), ("note", 0, 1), ("text", 1, 1)]


def test_sentence_splits_cover_edge_case_and_long_texts(spark, encoder):
    texts = [
        "One. Two?!  3.5 three\n\nFour. ",
        *EDGE_CASE_TEXTS,
        prose(0, 60_000).replace("ly ", "ly. "),
    ]
    counts_df = count_split_tokens(
        with_conflicting_columns(make_corpus_df(spark, texts)), encoder
    )
    assert counts_df.filter("doc_id = 0").select("start", "end").collect() == [
        (0, 5),
        (5, 12),
        (12, 23),
        (23, 29),
    ]
    totals_df = counts_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("n_tokens"), F.max("end")
    )
    tokenizer = encoder.tokenizer()
    token_counts = [len(tokenizer.encode(text or "").ids) for text in texts]
    assert_same_rows(
        totals_df,
        [
            (doc_id, count, count, len(texts[doc_id] or ""))
            for doc_id, count in enumerate(token_counts)
        ],
    )


def test_missing_sections_duplicate_rows_empty_input_and_invalid_rule(spark, encoder):
    rows = [
        (None, "a b c", None),
        (None, "a b c", None),
        (1, "a b c", []),
        (2, "a b c", [None, ("rest", 1, None)]),
    ]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {SECTIONS_TYPE}"
    ).coalesce(1)
    result_df = count_section_tokens(docs_df, encoder).select("doc_id", "n_tokens")
    assert result_df.collect() == [(None, 3), (None, 3), (1, 3), (2, 3), (2, 2)]
    assert count_split_tokens(make_corpus_df(spark, []), encoder).collect() == []
    with pytest.raises(ValueError):
        count_section_tokens(docs_df, encoder, "nearest")


def test_job_counts_every_token_exactly_once(spark, encoder):
    data_dir = get_sample_data_dir("sf0.001")
    tokenizer = encoder.tokenizer()
    totals_df = (
        jobs.sentence_token_counts(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        totals_df,
        [
            (doc_id, len(tokenizer.encode(text).ids))
            for doc_id, text in load_sample_texts(data_dir).items()
        ],
    )
