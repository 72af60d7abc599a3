import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm import jobs, jobs_sql
from ledgermill.llm.inverted_index import (
    TERM_PATTERN,
    build_index,
    read_index,
    write_index,
)
from ledgermill.llm.lexical_search import (
    END,
    Bm25,
    ScoredPostingList,
    TopHits,
    search_max_score,
    search,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_document_sql,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_bm25(
    docs: list[tuple], queries: list[tuple], top: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def score(tf: Counter, terms: list[str]) -> int:
        length_norm = k1 * (
            100 - b + b * tf.total() * len(doc_term_freqs) // total_terms
        )
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in tf
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in terms
            if term in tf
        )

    rows = []
    for query_id, text in set(queries):
        ranked = sorted(
            (-score(tf, extract_terms(text)), doc_id is None, doc_id or 0)
            for doc_id, tf in doc_term_freqs
        )
        hits = [
            (None if is_null_id else doc_id, -neg_score)
            for neg_score, is_null_id, doc_id in ranked[:top]
            if neg_score
        ]
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    return rows


def make_queries_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "query_id long, text string")


DOCS = [
    *(
        (doc_id, prose(doc_id, 5 + 7 * (doc_id % 40), ["en", "de", "el"][doc_id % 3]))
        for doc_id in range(300)
    ),
    *((doc_id, prose(1, 60)) for doc_id in range(1030, 1000, -1)),
    *enumerate(EDGE_CASE_TEXTS, 2000),
    (3000, prose(3000, 100_000)),
    (None, "Ünïcode x TWO"),
    (-5, "Ünïcode x TWO"),
    *[(4000, "said twice, under_one id")] * 2,
]
QUERIES = [
    *(
        (query_id, prose(-query_id, 1 + 2 * query_id, ["en", "de", "el"][query_id % 3]))
        for query_id in range(25)
    ),
    *enumerate(EDGE_CASE_TEXTS, 100),
    (200, prose(1, 60)),
    (201, prose(3000, 5_000)),
    (202, "said said SAID under"),
    (202, "ünïcode two"),
    *[(203, "Ünïcode")] * 2,
    (204, "unheardof"),
    (None, "th"),
]


@pytest.fixture(scope="module")
def index(spark):
    docs_df = make_corpus_df(
        spark, [text for _, text in DOCS], [doc_id for doc_id, _ in DOCS]
    )
    return build_index(with_conflicting_columns(docs_df), segment_bytes=40_000)


@pytest.mark.parametrize(
    "short_share, block_terms", [(0.1, 100_000), (0, 1000), (1, 3000)]
)
def test_search_matches_brute_force_for_any_mix_of_short_and_long_posting_lists(
    spark, index, short_share, block_terms
):
    queries_df = with_conflicting_columns(make_queries_df(spark, QUERIES))
    result_df = search(
        index, queries_df, short_share=short_share, block_terms=block_terms
    )
    assert_same_rows(result_df, brute_force_bm25(DOCS, QUERIES))


def test_search_with_custom_parameters_matches_brute_force(spark, index):
    result_df = search(
        index,
        make_queries_df(spark, QUERIES),
        top=3,
        scoring=Bm25(k1_tenths=12, b_percent=100),
    )
    assert_same_rows(result_df, brute_force_bm25(DOCS, QUERIES, 3, 12, 100))


def test_index_contains_every_term_of_every_document(index):
    doc_term_freqs = [
        Counter(extract_terms(text)) for _, text in DOCS if extract_terms(text)
    ]
    assert (index.documents, index.length) == (
        len(doc_term_freqs),
        sum(tf.total() for tf in doc_term_freqs),
    )
    doc_freqs = Counter(term for tf in doc_term_freqs for term in tf)
    collection_freqs = Counter(term for tf in doc_term_freqs for term in tf.elements())
    term_stats_df = index.lists.filter("term != ''").groupBy("term").sum("df", "uses")
    assert_same_rows(
        term_stats_df,
        [(term, doc_freqs[term], collection_freqs[term]) for term in doc_freqs],
    )
    assert index.lists.select("segment").distinct().count() > 5


def test_partition_exceeding_segment_document_limit_starts_new_segment(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id > 69995, 'rare a', 'a') AS text"
    )
    result_df = search(build_index(docs_df), make_queries_df(spark, [(1, "rare")]))
    assert [row.doc_id for row in result_df.orderBy("rank").collect()] == [
        69996,
        69997,
        69998,
        69999,
    ]


def test_indexes_from_separate_batches_are_searched_as_one(spark, tmp_path):
    batches = {
        f"{tmp_path}/day[{day}]": rows
        for day, rows in enumerate([DOCS[::2], [], DOCS[1::2]])
    }
    for index_dir, rows in batches.items():
        write_index(
            spark.createDataFrame(rows, "doc_id long, text string"),
            index_dir,
            segment_bytes=40_000,
        )
    result_df = search(read_index(spark, *batches), make_queries_df(spark, QUERIES))
    assert_same_rows(result_df, brute_force_bm25(DOCS, QUERIES))


def test_reading_incomplete_index_raises(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        read_index(spark, str(tmp_path))


def test_empty_inputs_return_no_hits(spark, index):
    assert search(index, make_queries_df(spark, [])).collect() == []
    result_df = search(
        build_index(make_corpus_df(spark, [])), make_queries_df(spark, QUERIES)
    )
    assert (
        result_df.columns == ["query_id", "rank", "doc_id", "score"]
        and result_df.collect() == []
    )


def make_scored_list(postings: dict[int, int], factor: int = 1) -> ScoredPostingList:
    ordinals = sorted(postings)
    return ScoredPostingList(
        factor * max(postings.values()),
        factor,
        [*ordinals, END],
        [postings[ordinal] for ordinal in ordinals],
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 30), st.integers(0, 5), min_size=1), max_size=6
    ),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_max_score_pruning_preserves_hits_and_ties(posting_lists, top):
    doc_ids = random.Random(0).sample(range(31), 31)
    top_hits = TopHits(top)
    top_hits.expect(np.array(list(posting_lists[0].values()) if posting_lists else []))
    search_max_score(
        [make_scored_list(postings) for postings in posting_lists], doc_ids, top_hits
    )
    ranked = sorted(
        (-sum(postings.get(ordinal, 0) for postings in posting_lists), doc_ids[ordinal])
        for ordinal in range(31)
    )
    assert sorted((-hit["score"], hit["doc_id"]) for hit in top_hits.hits()) == [
        hit for hit in ranked[:top] if hit[0]
    ]


def test_max_score_skips_most_of_a_long_low_impact_posting_list():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, i):
            ReadCountingList.reads += 1
            return super().__getitem__(i)

    common = make_scored_list(dict.fromkeys(range(50_000), 1))
    rare = make_scored_list(dict.fromkeys(range(0, 50_000, 2500), 9))
    top_hits = TopHits(10)
    top_hits.expect(np.array(rare.impacts))
    search_max_score(
        [common._replace(places=ReadCountingList(common.places)), rare],
        list(range(50_000)),
        top_hits,
    )
    assert (
        sorted(hit["doc_id"] for hit in top_hits.hits()) == list(range(0, 25_000, 2500))
        and ReadCountingList.reads < 500
    )


def test_job_matches_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    assert_matches_document_sql(
        jobs.best_documents_per_item(spark, data_dir),
        jobs_sql.BEST_DOCUMENTS_PER_ITEM,
        data_dir,
    )
