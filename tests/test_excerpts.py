"""Tests for selecting excerpts within a fixed request budget. All texts except the sample data are synthetic."""

import json
import random
import re
import time
import uuid
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from ledgermill.models import read_stated_amounts
from ledgermill.operators.excerpts import WindowSearch
from ledgermill.operators.passages import METRIC_TERMS
from ledgermill.plans import extraction
from ledgermill.schemas import METRICS
from tests.support import (
    get_query_plan,
    collect_rows,
    get_sample_data_dir,
    table,
    write_tables,
)

METRIC_STATEMENT_PATTERN = re.compile(
    rf"({'|'.join(METRIC_TERMS)})(?: was | of | at |\t)[(]?[$][0-9]+(?:,[0-9]{{3}})*(?:[.][0-9]+)?",
    re.ASCII | re.I,
)


def make_filing_texts_df(spark, texts: list):
    return table(
        spark,
        "filing_texts",
        [{"file_name": str(index), "text": text} for index, text in enumerate(texts)],
    )


def assert_matches_brute_force(row, text: str, search: WindowSearch) -> None:
    """Assert that the row matches a brute-force search over all window combinations."""
    matches = [
        (match[1].lower(), *match.span())
        for match in METRIC_STATEMENT_PATTERN.finditer(text)
    ]
    coverage = {
        start: frozenset(
            name
            for name, begin, end in matches
            if start <= begin and end <= start + search.width
        )
        for start in range(0, len(text), search.stride)
    }
    subsets = (
        subset
        for count in range(search.budget + 1)
        for subset in combinations(set(coverage.values()), count)
    )
    max_covered, neg_window_count = max(
        (len(frozenset().union(*subset)), -len(subset)) for subset in subsets
    )
    assert row[1:4] == (
        len({name for name, *_ in matches}),
        max_covered,
        -neg_window_count,
    )
    assert (
        row.window_starts == sorted(row.window_starts)
        and len(row.window_starts) == row.window_count
    )
    assert (
        len(frozenset().union(*map(coverage.__getitem__, row.window_starts)))
        == max_covered
    )
    assert row.excerpts == [
        text[start : start + search.width] for start in row.window_starts
    ]


@pytest.mark.parametrize(
    "search", [WindowSearch(60, 7, 3), WindowSearch(25, 1, 2), WindowSearch(40, 90, 20)]
)
def test_window_selection_matches_brute_force(spark, search):
    rng = random.Random(search.width)
    names = [*METRIC_TERMS, "TOTAL ASSETS", "prerevenue", "net ıncome", "total aſſetſ"]
    amounts = ["$5", "($1,234.5)", "$1,23", "$12,345,678", "$7.", "$", "5", "$1,2345"]
    fillers = ["", " ", "\r\n", "😀" * 9, "and so on ", "é"]
    parts = (names, [" was ", " of ", " AT ", "\t", " is "], amounts, fillers)
    texts = [
        "".join(rng.choice(part) for _ in range(rng.randrange(16)) for part in parts)
        for _ in range(300)
    ]
    for row in (
        rows := search.fit(make_filing_texts_df(spark, [*texts, None])).collect()
    ):
        assert_matches_brute_force(row, [*texts, ""][int(row.file_name)], search)
    assert len(rows) == 301


def test_skips_greedy_window_when_two_others_cover_more_metrics(spark):
    def make_window(*metric_indices: int) -> str:
        return " ".join(
            f"{METRIC_TERMS[index]} of $1" for index in metric_indices
        ).ljust(100)

    text = make_window(0, 1, 2, 3) + make_window(0, 1, 4) + make_window(2, 3, 5)
    assert WindowSearch(100, 100, 2).fit(make_filing_texts_df(spark, [text])).first()[
        1:5
    ] == (6, 6, 2, [100, 200])


@pytest.mark.parametrize("line_break", ["\n", " "])
def test_covers_sample_metrics_with_and_without_line_breaks(spark, line_break):
    sample = pq.read_table(f"{get_sample_data_dir('sf0.01')}/filing_texts.parquet")[
        "text"
    ].to_pylist()
    texts = [(text or "").replace("\n", line_break) for text in sample]
    for row in (
        rows := WindowSearch().fit(make_filing_texts_df(spark, texts)).collect()
    ):
        assert_matches_brute_force(row, texts[int(row.file_name)], WindowSearch())
    assert (
        sum(row.metrics_covered for row in rows)
        >= 0.9 * sum(row.metrics_stated for row in rows)
        > 0
    )


def test_job_returns_one_row_per_text_without_python_udfs(spark, data_dir):
    excerpts_df = extraction.fit_request_to_budget(spark, data_dir)
    assert [dtype for _, dtype in excerpts_df.dtypes] == [
        "string",
        "int",
        "int",
        "int",
        "array<int>",
        "array<string>",
    ]
    assert "Python" not in get_query_plan(excerpts_df)
    assert (
        len(excerpts_df.collect())
        == pq.read_metadata(f"{data_dir}/filing_texts.parquet").num_rows
    )


def test_large_single_line_filing_fits_budget_with_all_metrics(spark, tmp_path):
    def recording_model(request: dict) -> str:
        (tmp_path / f"{uuid.uuid4().hex}.json").write_text(json.dumps(request["lines"]))
        return read_stated_amounts(request)

    filler = "Fees of $3 were päid. " * 50_000
    statements = [
        f"{name} was ${index},000.5; " for index, name in enumerate(METRIC_TERMS, 1)
    ]
    text = "Oak, fiscal 2021. " + "".join(
        filler + "".join(statements[start : start + 3]) for start in (0, 3, 6)
    )
    input_dir = write_tables(tmp_path, filing_texts=[{"file_name": "a", "text": text}])
    start_time = time.perf_counter()
    result_df = extraction.extract_within_budget(
        spark, input_dir, model=recording_model
    ).select("lines_sent", "fiscal_year", *METRICS)
    assert collect_rows(result_df) == [
        (4, "2021", *(1000 * index + 0.5 for index in range(1, 10)))
    ]
    (request_path,) = tmp_path.glob("*.json")
    assert (
        sum(len(line["text"]) for line in json.loads(request_path.read_text()))
        <= 4 * 400
    )
    assert time.perf_counter() - start_time < 120


def test_excerpts_exclude_amounts_truncated_by_window_boundary(spark):
    texts = [
        "revenue of $5; net income of $1,234",
        "revenue of $5; net income of $1, 2",
    ]
    search = WindowSearch(33, 100, 1)
    expected = [
        ("0", "revenue of $5; net income of "),
        ("1", "revenue of $5; net income of $1, "),
    ]
    assert (
        sorted(collect_rows(search(make_filing_texts_df(spark, texts)).drop("line_no")))
        == expected
    )
    assert (
        sorted(collect_rows(search.openings(make_filing_texts_df(spark, texts))))
        == expected
    )
