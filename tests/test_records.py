"""Tests for parsing and validating model replies. All messages are synthetic, and many are deliberately malformed."""

import math

import pytest

from ledgermill.operators.records import accepted, extract_records, rejected
from ledgermill.schemas import DEFAULT_RECORD
from tests.support import message, make_reply_text, table

VALID_REPLY = make_reply_text()

# Case name -> (reply text, expected extraction status, expected rejection reason).
VALIDATION_CASES = {
    "complete": (VALID_REPLY, "ok", None),
    "padded": (f"\n {VALID_REPLY}\t", "ok", None),
    "null metric": (make_reply_text(revenue=None), "ok", None),
    "converted": (
        make_reply_text(
            fiscal_year=2020, revenue="12", net_income="-1.5e2", company_name=10**30
        ),
        "ok",
        None,
    ),
    "empty header": (make_reply_text(company_name=""), "ok", None),
    "half a surrogate pair": (make_reply_text(company_name="a\ud800"), "ok", None),
    "extra key": (VALID_REPLY[:-1] + ', "notes": NaN}', "ok", None),
    "last key wins": (
        VALID_REPLY.replace('"revenue": 1', '"revenue": "n/a", "revenue": 7'),
        "ok",
        None,
    ),
    "prose": ("I found no statements.", "unparsable", None),
    "fenced": (f"```json\n{VALID_REPLY}\n```", "unparsable", None),
    "trailing words": (f"{VALID_REPLY} Done.", "unparsable", None),
    "cut": (VALID_REPLY[:-1], "unparsable", None),
    "single quotes": (VALID_REPLY.replace('"', "'"), "unparsable", None),
    "endless nesting": ("[" * 200_000, "unparsable", None),
    "no text": (None, "unparsable", None),
    "empty object": ("{}", "ok", "missing_key"),
    "array": (f"[{VALID_REPLY}]", "ok", "missing_key"),
    "null": ("null", "ok", "missing_key"),
    "recased key": (
        make_reply_text(company_name=None).replace("revenue", "Revenue"),
        "ok",
        "missing_key",
    ),
    "section replaced": (VALID_REPLY[:-1] + ', "cash_flow": 3}', "ok", "missing_key"),
    "null header": (
        make_reply_text(company_name=None, revenue="n/a"),
        "ok",
        "null_header",
    ),
    "fractional year": (make_reply_text(fiscal_year=2020.0), "ok", "null_header"),
    "boolean header": (make_reply_text(document_type=True), "ok", "null_header"),
    "endless digits": (
        VALID_REPLY.replace('"revenue": 1', '"revenue": ' + "1" * 5000),
        "ok",
        "bad_metric",
    ),
    **{
        f"metric {value!r}": (make_reply_text(revenue=value), "ok", "bad_metric")
        for value in (
            "1,234",
            "n/a",
            "",
            " 12",
            "+1",
            "1_0",
            "NaN",
            "٣",
            True,
            math.nan,
            -math.inf,
            {"value": 1},
        )
    },
}


def extract_test_records(spark, paths: list[str], messages: list[dict]):
    filings_df = table(
        spark,
        "raw_filings",
        [{"filing_id": i, "path": path} for i, path in enumerate(paths)],
    )
    return extract_records(filings_df, table(spark, "model_messages", messages))


@pytest.fixture(scope="module")
def records(spark):
    messages = [
        message(i, i, reply)
        for i, (reply, _, _) in enumerate(VALIDATION_CASES.values())
    ]
    return extract_test_records(
        spark, [name.replace("/", "") for name in VALIDATION_CASES], messages
    )


@pytest.fixture(scope="module")
def by_case(records):
    return dict(zip(VALIDATION_CASES, records.orderBy("filing_id").collect()))


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_extraction_status_and_rejection_reason(by_case, case):
    assert (by_case[case].extraction_status, by_case[case].reason) == VALIDATION_CASES[
        case
    ][1:]


def test_values_are_cast_to_schema_types(by_case):
    record = by_case["converted"]
    assert (record.company_name, record.fiscal_year) == (str(10**30), "2020")
    assert (record.revenue, record.net_income) == (12, -150)
    assert by_case["last key wins"].revenue == 7
    assert by_case["metric True"].revenue is None


def test_failed_extraction_returns_default_record(by_case):
    assert {
        field: by_case["prose"][field] for field in DEFAULT_RECORD
    } == DEFAULT_RECORD


def test_accepted_and_rejected_counts_sum_to_input_count(records):
    assert accepted(records).count() + rejected(records).count() == len(
        VALIDATION_CASES
    )
    valid_count = sum(case[1:] == ("ok", None) for case in VALIDATION_CASES.values())
    assert accepted(records, keep_defaults=False).count() == valid_count


def test_no_fallback_to_other_filings_messages_or_content_blocks(spark):
    image_first_content = {
        "content": [
            {"type": "image", "text": None},
            {"type": "text", "text": VALID_REPLY},
        ]
    }
    messages = [
        message(1, 0, VALID_REPLY),
        message(2, 1, VALID_REPLY, role="user"),
        message(4, 2, VALID_REPLY, turn=1),
        message(3, 2, "Thanks.", turn=2),
        message(5, 3, None) | image_first_content,
        message(6, 4, "One moment."),
        message(7, 4, VALID_REPLY),
    ]
    records = extract_test_records(
        spark, ["a/entry", "b/entry", "turn", "block", "tie"], messages
    ).collect()
    statuses = {record.file_name: record.extraction_status for record in records}
    assert statuses == {
        "entry": "no_reply",
        "turn": "unparsable",
        "block": "unparsable",
        "tie": "ok",
    }
