"""Test jobs on small synthetic edge-case inputs against manually computed results."""

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from ledgermill.plans import extraction, facts, quality, snapshots, trends
from ledgermill.schemas import BALANCE, CASH, DEFAULT_RECORD, METRICS
from tests.support import (
    assert_same_rows,
    make_gold_rows,
    message,
    make_reply_text,
    write_tables,
)

END = date(2020, 12, 31)


class Case(NamedTuple):
    job: Callable
    tables: dict[str, list[dict]]
    expected: list[tuple]
    unchecked: tuple[str, ...] = ()


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def filings(metrics: str, *values: tuple) -> dict[str, list[dict]]:
    return make_gold_rows(
        rows(
            f"company_name fiscal_year {metrics}",
            *((name, str(year), *rest) for name, year, *rest in values),
        )
    )


def make_tagged_tables(
    columns: str, *values: tuple, **tables: list[dict]
) -> dict[str, list[dict]]:
    """Build tagged elements (in millions) and their contexts.

    Every file gets the context `all` and the segment contexts `n` and `s`, all with the same period end.
    """
    defaults = {"scale": 6, "context_ref": "all", "name": "Sales"}
    elements = [
        {"position": index, **defaults, **row}
        for index, row in enumerate(rows(f"file_name {columns}", *values))
    ]
    contexts = [
        {
            "file_name": file_name,
            "context_ref": name,
            "period_end": END,
            "segment": None if name == "all" else name,
        }
        for file_name in {row[0] for row in values}
        for name in ("all", "n", "s")
    ]
    return {
        "tagged_elements": elements + elements[:1],
        "fact_contexts": contexts,
        **tables,
    }


SALES_CONCEPT_MAP = [{"name": "Sales", "field": "revenue"}]
SNAPSHOT_ROWS = rows(
    "run_ts company fiscal_year revenue net_income",
    *((run_ts, "Oak", "2020", 5, 1) for run_ts in "1124"),
    ("3", "Unknown", "2023", 0, 0),
    ("1", "Elm", "2020", 9, 9),
    ("2", "Elm", "2020", 7, None),
    ("2", "Elm", "2020", float("inf"), 3),
)
WRAPPED_REPLIES = [
    f"```json\n{make_reply_text(revenue=0)}\n``` See note {{7}}.",
    f'Using your {{template}} and {{"a": 1}}: {make_reply_text(revenue=1, company_name="}{")}',
    make_reply_text(),
    f"Here: {make_reply_text(revenue='n/a')}",
    f"Cut: {make_reply_text()[:-1]}",
]

CASES = [
    Case(
        extraction.build_requests,
        {
            "raw_filings": rows(
                "filing_id path content",
                (1, "x/a", b"1"),
                (2, "a", None),
                (3, "b", b"1"),
                (4, "y/b", b""),
            )
        },
        [
            (
                "b",
                4,
                "gpt-4o",
                "json_object",
                "file_search",
                0,
                hashlib.sha256(b"").hexdigest(),
            )
        ],
        ("instructions", "prompt"),
    ),
    Case(
        extraction.reply_key_census,
        {
            "model_messages": [
                *[
                    message(
                        1,
                        1,
                        '{"x": 1, "x": [], "cash_flow": {"revenue": NaN, "investing_cash_flow": {"a": 1}}}',
                    )
                ]
                * 2,
                message(2, 1, ' {"\\u0078": [1], "cash_flow": null} '),
                message(3, 1, '{"x": []} and more'),
                message(4, 1, '{"x": []}', "user"),
            ]
        },
        [
            ("x", None, "array", 2, False),
            ("cash_flow", None, "object", 1, True),
            ("cash_flow", None, "null", 1, True),
            ("cash_flow", "revenue", "number", 1, False),
            ("cash_flow", "investing_cash_flow", "object", 1, True),
        ],
    ),
    Case(
        extraction.recover_wrapped_replies,
        {
            "raw_filings": rows("filing_id path", *enumerate("abcde")),
            "model_messages": [
                message(index, index, text)
                for index, text in enumerate(WRAPPED_REPLIES)
            ],
        },
        [
            ("a", 0, "Alder Works", "2020", "10-K", 0.0),
            ("b", 1, "}{", "2020", "10-K", 1.0),
        ],
        METRICS[1:],
    ),
    Case(
        trends.company_ratios,
        filings(
            " ".join(METRICS),
            ("Oak", 2020, *[1] * 9),
            ("Oak", 2020, 200, 50, -10, 400, 300, -100, 30, -45, 0),
            ("Elm", 2020, 0, 5, 5, float("nan"), 1, 0, 1, None),
            ("Oak", "FY20", *[1] * 9),
            ("Unknown", 2023, *[1] * 9),
        ),
        [
            ("Oak", "2020", 2, 25.0, -2.5, 10.0, -300.0, -15.0),
            ("Elm", "2020", 3, *[None] * 5),
        ],
    ),
    Case(
        trends.consecutive_year_growth,
        filings(
            "revenue net_income total_assets",
            ("Oak", 2019, 0, -40, None),
            ("Oak", 2020, 5, -10, 1),
            ("Oak", 2022, 9, 9, 9),
        ),
        [
            ("Oak", "2020", "revenue", 5.0, 0.0, None),
            ("Oak", "2020", "net_income", -10.0, -40.0, 75.0),
        ],
    ),
    Case(
        trends.long_run_growth,
        filings(
            "revenue",
            *(
                ("Oak", 2010 + year, revenue)
                for year, revenue in {0: 1, 1: 2, 2: 3, 4: 4, 5: 64, 6: 64}.items()
            ),
            *(("Elm", 2010 + year, revenue) for year, revenue in enumerate([4, 0, 1])),
            ("Ash", 2010, 5),
        ),
        [("Oak", 6, "2010", "2016", 100.0, 2), ("Elm", 2, "2010", "2012", -50.0, 0)],
    ),
    Case(
        trends.trailing_three_years,
        filings(
            "revenue net_income",
            ("Oak", 2010, 100, 10),
            ("Oak", 2011, 300, 10),
            ("Oak", 2013, -300, 1),
            ("Oak", 2016, 7),
        ),
        [
            ("Oak", "2010", 1, 100.0, 10.0),
            ("Oak", "2011", 2, 200.0, 5.0),
            ("Oak", "2013", 2, 0.0, None),
            ("Oak", "2016", 0, None, None),
        ],
    ),
    Case(
        trends.top_companies_by_year,
        filings(
            "revenue",
            *(
                (str(index), 2020, revenue)
                for index, revenue in enumerate([10] * 9 + [4, 4, 2, -50])
            ),
        ),
        [
            *((str(index), "2020", 1, 10.0, 10.0) for index in range(9)),
            *((name, "2020", 10, 4.0, 4.0) for name in ("9", "10")),
        ],
    ),
    Case(
        trends.cash_flow_transitions,
        filings(
            " ".join(CASH.metrics),
            *(("Oak", year, 0, -1, -1) for year in (2010, 2011, 2012, 2014)),
            *(
                ("Elm", 2010 + year, flow, -1, -1)
                for year, flow in enumerate([1, 1, -1, None])
            ),
        ),
        [("+--", "+--", 3, 2, 0.75), ("+--", "---", 1, 1, 0.25)],
    ),
    Case(
        quality.balance_identity_check,
        filings(
            " ".join(BALANCE.metrics),
            *(
                ("Oak", 2020, *balances)
                for balances in [(1000, 900, 95), (1000, 900, 106), (0, 0, 0), (5, 1)]
            ),
        ),
        [(2, "Oak", "2020", 1000.0, -6.0)],
    ),
    Case(
        quality.duplicate_company_years,
        filings(
            "revenue",
            *(("Oak", 2020, revenue) for revenue in (5, 5, 7, float("inf"))),
            ("oak", 2020, 1),
            *[("Unknown", 2023)] * 2,
        ),
        [
            ("Oak", "2020", 4, 4, 2, 5.0, 7.0, True),
            ("Unknown", "2023", 2, 7, 0, None, None, False),
        ],
    ),
    Case(
        quality.missing_fiscal_years,
        filings(
            "",
            *(("Oak", year) for year in (2016, 2010, 2010, 2011, 2013, "2014 ")),
            ("Unknown", 2010),
            ("Unknown", 2023),
        ),
        [("Oak", 2012, 2012, 1), ("Oak", 2014, 2015, 2)],
    ),
    Case(
        quality.default_record_impact,
        make_gold_rows(
            [
                DEFAULT_RECORD,
                DEFAULT_RECORD | {"revenue": 6},
                {"company_name": "Oak", "fiscal_year": "2023", "revenue": 0},
            ]
        ),
        [
            ("revenue", 3, 1, 0, 1, 2.0, 3.0),
            *((metric, 3, 1, 1, 1, 0.0, 0.0) for metric in METRICS[1:3]),
            *((metric, 3, 2, 1, 0, 0.0, None) for metric in METRICS[3:]),
        ],
    ),
    Case(
        quality.unit_error_suspects,
        filings(
            "revenue total_assets",
            *(
                ("Oak", 2010 + year, revenue)
                for year, revenue in enumerate([1, 300, 89_999, 90_000])
            ),
            ("Elm", 2010, 1, 1),
            ("Elm", 2011, 1, 1e6),
        ),
        [
            ("Oak", "2010", "revenue", 1.0, 300.0, "too_small"),
            ("Oak", "2013", "revenue", 90_000.0, 300.0, "too_large"),
        ],
    ),
    Case(
        facts.restated_amounts,
        make_tagged_tables(
            "text context_ref",
            *(
                (f"oak-202{year}1231.htm", text)
                for year, text in [(0, "5"), (0, "9"), (1, "8"), (2, "6")]
            ),
            *(
                (f"elm-202{year}1231.htm", text)
                for year, text in enumerate(["5", "7", "5.0"])
            ),
            ("elm-20231231.htm", "1", "n"),
            concept_map=SALES_CONCEPT_MAP,
        ),
        [
            (
                "oak",
                "Sales",
                None,
                None,
                END,
                "oak-20201231.htm",
                5.0,
                "oak-20221231.htm",
                6.0,
            )
        ],
    ),
    Case(
        facts.segment_sum_check,
        make_tagged_tables(
            "text context_ref",
            *(
                ("a", *fact)
                for fact in [("1,000", "all"), ("600", "n"), ("1", "n"), ("405", "s")]
            ),
            ("b", "1000", "all"),
            ("b", "1006", "n"),
            ("c", "1", "n"),
        ),
        [
            ("a", "Sales", None, None, END, 1000.0, 2, 1005.0, True),
            ("b", "Sales", None, None, END, 1000.0, 1, 1006.0, False),
        ],
    ),
    Case(
        facts.dropped_number_audit,
        make_tagged_tables(
            "text tag",
            ("a", "(1,204.5)"),
            ("b", " (3.25) "),
            ("a", None),
            ("a", "1e3"),
            ("a", "1,5"),
            ("a", "x", "nonnumeric"),
        ),
        [("(9.9)", 2, 2, 0.4), ("", 1, 1, 0.2), ("9a9", 1, 1, 0.2)],
    ),
    Case(
        facts.concept_usage,
        make_tagged_tables(
            "name tag",
            *((file_name, "Own") for file_name in ("a-b-1", "a-b-1", "a-b-2", "a")),
            ("a", None),
            ("a", "Sales", "continuation"),
            concept_map=SALES_CONCEPT_MAP,
        ),
        [
            ("Own", None, 4, 3, 2),
            ("Unknown", None, 1, 1, 1),
            ("Sales", "revenue", 0, 0, 0),
        ],
    ),
    Case(
        facts.company_identity_groups,
        make_tagged_tables(
            "text name tag",
            *(
                (file_name, text, "Name", "nonnumeric")
                for file_name, text in {
                    "c-1": "Oak",
                    "b-1": " OAK ",
                    "b-2": "Elm",
                    "Z-1": "elm",
                    "d-1": "",
                    "e-1": " ",
                }.items()
            ),
            concept_map=[{"name": "Name", "field": "company_name"}],
        ),
        [
            ("Z", "Z", 3, 4),
            ("b", "Z", 3, 4),
            ("c", "Z", 3, 4),
            ("d", "d", 1, 1),
            ("e", "e", 1, 1),
        ],
    ),
    Case(
        snapshots.consolidate_snapshots,
        {"income_snapshots": SNAPSHOT_ROWS},
        [
            ("Oak", "2020", 5.0, None, 1.0, "1", "4", 3, True),
            ("Elm", "2020", 7.0, None, None, "1", "2", 2, False),
        ],
    ),
    Case(
        snapshots.snapshot_history,
        {"income_snapshots": SNAPSHOT_ROWS},
        [
            ("Oak", "2020", 5.0, None, 1.0, "1", "3", 2),
            ("Oak", "2020", 5.0, None, 1.0, "4", None, 1),
            ("Elm", "2020", 9.0, None, 9.0, "1", "2", 1),
            ("Elm", "2020", 7.0, None, None, "2", "3", 1),
            ("Elm", "2020", None, None, 3.0, "2", "3", 1),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since each spends most of its time waiting on inputs this small."""

    def run_case(case: Case, input_dir: str):
        return case.job(spark, input_dir).drop(*case.unchecked).toArrow()

    input_dirs = [
        write_tables(tmp_path_factory.mktemp("case"), **case.tables) for case in CASES
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            case.job: pool.submit(run_case, case, input_dir)
            for case, input_dir in zip(CASES, input_dirs)
        }


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_job_returns_expected_rows(results, case):
    assert_same_rows(results[case.job].result(), case.expected)
