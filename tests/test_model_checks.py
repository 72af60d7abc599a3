"""Tests for validating and repairing model output, using hand-written synthetic replies and filings."""

import time
from datetime import date

import pytest

from ledgermill.functions.replies import find_embedded_record
from ledgermill.operators.passages import select_passages
from ledgermill.plans import extraction
from ledgermill.schemas import METRICS
from tests.support import (
    assert_same_rows,
    message,
    make_reply_text,
    collect_rows,
    table,
    write_tables,
)

# One case for each of the nine metrics: (model value, value tagged in the report, expected outcome).
COMPARISON_CASES = [
    (12.5, "12.5", "match"),
    (0, "0", "match"),
    (-7, "7", "sign"),
    (7000, "7", "unit"),
    (0.007, "7", "unit"),
    (-7000, "7", "different"),
    (7, "(7)", "missing"),
    (None, "8", "missing"),
    (None, None, "missing"),
]


@pytest.fixture
def compared_dir(tmp_path):
    context_key = {"file_name": "a.b.htm", "context_ref": "year"}
    elements = [
        {
            **context_key,
            "position": position,
            "name": metric,
            "text": tagged_value,
            "scale": 6,
            "unit_ref": "usd",
        }
        for position, (metric, (_, tagged_value, _)) in enumerate(
            zip(METRICS, COMPARISON_CASES)
        )
    ]
    reply = make_reply_text(
        **{
            metric: model_value
            for metric, (model_value, _, _) in zip(METRICS, COMPARISON_CASES)
        }
    )
    return write_tables(
        tmp_path,
        raw_filings=[
            {"filing_id": 1, "path": "in/a.b.pdf"},
            {"filing_id": 2, "path": "in/a.pdf"},
        ],
        model_messages=[message(1, 1, reply), message(2, 2, reply)],
        tagged_elements=elements,
        fact_contexts=[
            {
                **context_key,
                "period_start": date(2020, 1, 1),
                "period_end": date(2020, 12, 31),
            }
        ],
        concept_map=[{"name": metric, "field": metric} for metric in METRICS],
    )


def test_reconciliation_classifies_each_mismatch_type(spark, compared_dir):
    outcomes_df = extraction.reconcile_replies_with_facts(spark, compared_dir).select(
        "metric", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [
            (metric, outcome)
            for metric, (_, _, outcome) in zip(METRICS, COMPARISON_CASES)
        ],
    )


def test_fills_only_null_metrics_from_same_report(spark, compared_dir):
    assert collect_rows(extraction.fill_gaps_from_facts(spark, compared_dir)) == [
        ("a.b.pdf", METRICS[7], "a.b.htm", 8.0)
    ]


def test_recovers_only_valid_records_from_unparsable_replies(spark, tmp_path):
    valid_reply = make_reply_text(company_name="Brace } Works")
    replies = {
        "fenced": f"```json\n{valid_reply}\n```",
        "explained": f"Here it is: {valid_reply} All in millions.",
        "fine": valid_reply,
        "listed": f"[{valid_reply}]",
        "cut": f"Here: {valid_reply[:-1]}",
        "invalid": f"Here: {make_reply_text(revenue='n/a')}",
    }
    input_dir = write_tables(
        tmp_path,
        raw_filings=[{"filing_id": i, "path": name} for i, name in enumerate(replies)],
        model_messages=[
            message(i, i, reply) for i, reply in enumerate(replies.values())
        ],
    )
    recovered_df = extraction.recover_wrapped_replies(spark, input_dir).select(
        "file_name", "company_name"
    )
    assert_same_rows(
        recovered_df, [("fenced", "Brace } Works"), ("explained", "Brace } Works")]
    )


@pytest.mark.parametrize(
    "false_start",
    ['see {"a": x ', '{"a": ', '{"a": [{"b": "}"}, ', '{"oops ', '{"a": 1} '],
)
def test_finds_record_after_megabytes_of_json_fragments_in_linear_time(false_start):
    start_time = time.process_time()
    name = 'Long "{name" \\ é' * 50
    assert (
        find_embedded_record(
            f"{false_start * 200_000}? {make_reply_text(company_name=name)}."
        )["company_name"]
        == name
    )
    assert time.process_time() - start_time < 15


def test_selects_passages_at_end_of_long_text(spark):
    text = "Filler (a.b)\n" * 50_000 + "AXB\r\nR&D (A.B) and r&d"
    texts_df = table(spark, "filing_texts", [{"file_name": "a", "text": text}])
    top_passages_df = select_passages(texts_df, terms=["R&D", "(a.b)"], per_file=2)
    assert collect_rows(top_passages_df) == [
        ("a", 1, 50_001, 3, "R&D (A.B) and r&d"),
        ("a", 2, 0, 1, "Filler (a.b)"),
    ]
