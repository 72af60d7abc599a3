"""Tests for XBRL context parsing and annual history. Inline filings are synthetic; some are deliberately malformed."""

from datetime import date

from ledgermill.plans import facts
from ledgermill.sources.tables import read_table
from tests.support import assert_same_rows, get_sample_data_dir, write_tables

CONCEPT_MAP = [
    {"name": "Sales", "field": "revenue", "priority": 1},
    {"name": "Turnover", "field": "revenue", "priority": 2},
    {"name": "Assets", "field": "total_assets"},
    {"name": "Year", "field": "fiscal_year"},
]


def make_element(tag: str, text: str = "", attributes: str = "") -> str:
    return f"<{tag} {attributes}>{text}</{tag}>"


def context(context_id: str, start: str | None, end: str, extra_xml: str = "") -> str:
    period = (
        make_element("xbrli:startDate", start) + make_element("xbrli:endDate", end)
        if start
        else make_element("xbrli:instant", end)
    )
    return make_element("xbrli:context", period + extra_xml, f'id="{context_id}"')


def amount(
    name: str, context_ref: str, text: str, attributes: str = "unitRef=USD scale=6"
) -> str:
    return make_element(
        "ix:nonFraction", text, f"name={name} contextRef={context_ref} {attributes}"
    )


def test_parses_context_edge_cases(spark, tmp_path, store):
    members = (
        "<xbrldi:typedMember dimension=b> <i>x</i>&amp;y </xbrldi:typedMember>" * 2
        + "<XBRLDI:EXPLICITMEMBER>Z"
    )
    fragments = [
        context("year", "&nbsp;2020-01-01T00:00", "\n2020-12-31 ")
        + context("year", None, "1999-01-01"),
        context(
            "Year",
            "2021-02-30",
            "31.12.2021",
            make_element("xbrli:instant", "2021-12-31"),
        ),
        context("part", None, "2020-12-31", members) + context("", None, "2020-12-31"),
        f"<xbrli:context id=empty /><!-- {context('comment', None, '2020-12-31')} -->",
        make_element("xbrli:instant", "2001-01-01"),
        f"<XBRLI:Context ID='open'>{context('year', None, '2002-02-02')}<xbrli:instant>2003-03-03",
    ]
    filings = [{"file_name": "a", "html": "".join(fragments)}, {"file_name": "b"}]
    contexts_df = facts.html_to_fact_contexts(
        spark, write_tables(tmp_path, full_html_filings=filings), store.root
    )
    expected = [
        ("a", "year", date(2020, 1, 1), date(2020, 12, 31), None),
        ("a", "Year", None, None, None),
        ("a", "part", None, date(2020, 12, 31), "=Z;b=x&y;b=x&y"),
        ("a", "empty", None, None, None),
        ("a", "open", None, date(2003, 3, 3), None),
    ]
    assert_same_rows(read_table(spark, store.root, "fact_contexts"), expected)
    assert (
        contexts_df.dtypes == read_table(spark, str(tmp_path), "fact_contexts").dtypes
    )


def test_annual_history_returns_expected_rows(spark, tmp_path):
    header = "".join(
        context(f"y{year}", f"{year}-01-01", f"{year}-12-31")
        for year in range(2017, 2022)
    )
    header += context("end20", None, "2020-12-31") + context(
        "end16", None, "2016-12-31"
    )
    header += context("quarter", "2021-10-01", "2021-12-31")
    header += context(
        "part",
        "2021-01-01",
        "2021-12-31",
        make_element("xbrldi:explicitMember", "North"),
    )
    older = (
        amount("Sales", "y2020", "10")
        + amount("Sales", "y2019", "9")
        + amount("Assets", "end20", "50")
    )
    older += (
        amount("Assets", "end16", "1")
        + amount("Sales", "y2018", "n/a")
        + amount("Year", "y2017", "2017")
    )
    newer = "".join(
        amount("Sales", context_ref, "1")
        for context_ref in ("quarter", "part", "missing")
    )
    newer += amount("Sales", "y2021", "2", "unitRef=eur") + amount(
        "Turnover", "y2021", "3"
    )
    newer += amount("Sales", "y2021", "12,500", "unitRef=usd scale=3 sign=-") + amount(
        "Sales", "y2021", "4"
    )
    newer += amount("Turnover", "y2020", "11")
    pages = {
        "o-k-20201231.htm": header + older,
        "o-k-20211231.htm": newer + header,
        "undated.htm": header + older,
    }
    filings = [{"file_name": name, "html": html} for name, html in pages.items()]
    input_dir = write_tables(
        tmp_path, full_html_filings=filings, concept_map=CONCEPT_MAP
    )
    expected_by_year = {2019: (9.0, None), 2020: (11.0, 50.0), 2021: (-12.5, None)}
    assert_same_rows(
        facts.html_to_annual_history(spark, input_dir).select(
            "filer", "year_end", "revenue", "total_assets"
        ),
        [
            ("o-k", date(year, 12, 31), *values)
            for year, values in expected_by_year.items()
        ],
    )


def test_sample_keys_are_unique_and_empty_input_returns_no_rows(spark, empty_dir):
    for job in (facts.html_to_fact_contexts, facts.html_to_annual_history):
        keys = [row[:2] for row in job(spark, get_sample_data_dir("sf0.01")).collect()]
        assert len(set(keys)) == len(keys) > 0
        assert job(spark, empty_dir).collect() == []
