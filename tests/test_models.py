"""Tests for model calls. The filings, models, endpoint and API key are fake, and no network requests are made."""

import base64
import io
import json
import re
import urllib.error
import urllib.request
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgermill import models
from ledgermill.models import PROMPT, ChatModel, model_identity, read_labelled_amounts
from ledgermill.plans import extraction, loading
from ledgermill.schemas import FIELDS, SECTIONS
from ledgermill.sinks import replies as reply_store
from ledgermill.sinks.replies import PASSAGE_CALLS, CallLimits, collect_replies
from ledgermill.sources.files import list_filings
from ledgermill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    message,
    make_reply_text,
    collect_rows,
    table,
    write_tables,
)


@pytest.fixture
def calls(tmp_path) -> Path:
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def make_uppercase_model(calls_dir: Path):
    """Return a fake model that records each call in a file, raises on b'bad' and otherwise uppercases its input."""

    def model(content: bytes | None) -> str:
        (calls_dir / uuid.uuid4().hex).write_bytes(content or b"none")
        if content == b"bad":
            raise TimeoutError("too slow")
        return content.decode().upper()

    return model


def read_recorded_calls(calls_dir: Path) -> list[str]:
    return sorted(file.read_text() for file in calls_dir.iterdir())


def make_filings_df(spark, entries: list[tuple[str, bytes | None]]):
    rows = [
        {"filing_id": i, "path": path, "content": content}
        for i, (path, content) in enumerate(entries)
    ]
    return table(spark, "raw_filings", rows)


def test_caches_replies_and_retries_only_failed_calls(spark, store, calls):
    filings_df = make_filings_df(
        spark,
        [
            ("x/a", b"old"),
            ("y/a", b"new"),
            ("b", b"bad"),
            ("c", b"logged"),
            ("d", None),
        ],
    )
    messages_df = table(
        spark, "model_messages", [message(1, 0, "stale"), message(2, 3, None)]
    )

    def run():
        replies_df = collect_replies(
            store,
            filings_df,
            make_uppercase_model(calls),
            messages_df,
            CallLimits(calls_per_task=2),
        )
        return {
            row.file_name: (row.action, row.reply) for row in replies_df.collect()
        }, replies_df

    outcomes, replies_df = run()
    assert outcomes == {
        "a": ("called", "NEW"),
        "b": ("failed", None),
        "c": ("reused", None),
        "d": ("failed", None),
    }
    assert collect_rows(replies_df.filter("file_name = 'b'").select("error")) == [
        ("TimeoutError: too slow",)
    ]
    assert read_recorded_calls(calls) == ["bad", "new", "none"]
    assert run()[0] == outcomes | {"a": ("reused", "NEW")}
    assert read_recorded_calls(calls) == ["bad", "bad", "new", "none", "none"]


def test_reprocesses_changed_files_but_not_moved_files(spark, store, calls):
    collect_replies(
        store,
        make_filings_df(spark, [("a", b"one"), ("b", b"two")]),
        make_uppercase_model(calls),
    )
    replies_df = collect_replies(
        store,
        make_filings_df(spark, [("x/b", b"two"), ("a", b"three")]),
        make_uppercase_model(calls),
    )
    assert_same_rows(
        replies_df.select("file_name", "reply"), [("a", "THREE"), ("b", "TWO")]
    )
    assert read_recorded_calls(calls) == ["one", "three", "two"]


def test_reply_cache_is_keyed_by_model_and_reused_on_restart(spark, store, calls):
    filings_df = make_filings_df(spark, [("a", b"one")])
    assert (
        collect_replies(store, filings_df, lambda content: "first").first().reply
        == "first"
    )
    for action in ("called", "reused"):
        replies_df = collect_replies(store, filings_df, make_uppercase_model(calls))
        assert collect_rows(replies_df.select("reply", "action")) == [("ONE", action)]
    assert read_recorded_calls(calls) == ["one"]


def test_model_identity_depends_on_code_config_and_prompt(monkeypatch):
    def make_constant_model(text: str):
        return lambda content: text

    distinct_models = [
        make_constant_model("a"),
        make_constant_model("b"),
        lambda content: "a",
        lambda content: "b",
        read_labelled_amounts,
    ]
    distinct_models += [
        ChatModel("x"),
        ChatModel("y"),
        ChatModel("x", name="n"),
        ChatModel("x").read_passages,
    ]
    distinct_models += [partial(max, "a"), partial(max, "b")]
    assert len(set(map(model_identity, distinct_models))) == len(distinct_models)
    assert model_identity(make_constant_model("a")) == model_identity(
        make_constant_model("a")
    )
    original_identity = model_identity(ChatModel("x"))
    assert model_identity(ChatModel("x", attempts=9)) == original_identity
    monkeypatch.setitem(models.REQUEST_SETTINGS, "prompt", "Another prompt")
    assert model_identity(ChatModel("x")) != original_identity


@pytest.mark.parametrize("from_files, exchanges", [(False, 1), (True, 0)])
def test_file_content_is_never_sorted_and_shuffled_at_most_once(
    spark, store, tmp_path, configure, monkeypatch, from_files, exchanges
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    input_dir = write_tables(
        tmp_path / "in",
        raw_filings=[{"filing_id": 1, "path": "a.pdf", "content": b"text"}],
    )
    (tmp_path / "in" / "a.pdf").write_bytes(b"text")
    filings_df = (
        list_filings(spark, input_dir)
        if from_files
        else read_table(spark, input_dir, "raw_filings")
    )
    captured_dfs = []
    original_call_model = reply_store.call_model
    monkeypatch.setattr(
        reply_store,
        "call_model",
        lambda df, *args: captured_dfs.append(df) or original_call_model(df, *args),
    )
    assert (
        collect_replies(store, filings_df, lambda content: content.decode())
        .first()
        .reply
        == "text"
    )
    plan_nodes = [captured_dfs[0]._jdf.queryExecution().executedPlan()]
    content_operators = []
    for node in plan_nodes:
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
        content_operators += [node.nodeName()] * ("content" in node.output().toString())
    assert (content_operators.count("Exchange"), content_operators.count("Sort")) == (
        exchanges,
        0,
    )


def test_request_contains_cover_lines_selected_passages_and_settings(
    spark, store, tmp_path, calls
):
    def model(request: dict) -> str:
        (calls / uuid.uuid4().hex).write_text(json.dumps(request))
        if len(request["lines"]) == 1:
            raise ValueError("too short")
        return models.read_stated_amounts(request)

    text = "Oak\r\nRevenue in FISCAL 20215\nfiller\nNet income was ($1,204.5); revenue of $7\nRevenue\t$8"
    texts = {"a": text, "b": "one line", "c": "", "d": None}
    for run, filler in enumerate(["filler", "other filler"]):
        rows = [
            {"file_name": name, "text": content and content.replace("filler", filler)}
            for name, content in texts.items()
        ]
        input_dir = write_tables(tmp_path / str(run), filing_texts=rows)
        result_df = extraction.extract_from_passages(
            spark, input_dir, store.root, model
        )
    defaults = ("Unknown", "2023", 0.0, 0.0, 0.0)
    assert_same_rows(
        result_df.select(
            *result_df.columns[:5], "revenue", "operating_income", "net_income"
        ),
        [
            ("a", "replied", 4, "Oak", "2021", 7.0, None, -1204.5),
            ("b", "failed", 1, *defaults),
            *((name, "not_sent", 0, *defaults) for name in "cd"),
        ],
    )
    (request,) = [
        json.loads(payload)
        for payload in read_recorded_calls(calls)
        if "Oak" in payload
    ]
    expected_lines = [
        {"line_no": line_no, "text": line}
        for line_no, line in enumerate(text.splitlines())
        if line_no != 2
    ]
    assert request == {**models.REQUEST_SETTINGS, "lines": expected_lines}
    stored_df = (
        store.current()
        .read(PASSAGE_CALLS)
        .select("file_name", "line_numbers", "error")
        .distinct()
    )
    assert sorted(collect_rows(stored_df)) == [
        ("a", [0, 1, 3, 4], None),
        ("b", [0], "ValueError: too short"),
    ]


def test_interrupted_run_resumes_after_last_committed_batch(
    spark, store, calls, monkeypatch
):
    names = list("abcdefg")
    filings_df = make_filings_df(spark, [(name, name.encode()) for name in names])
    limits = CallLimits(calls_per_commit=3)
    remaining_calls = [reply_store.call_model]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            reply_store, "call_model", lambda *args: remaining_calls.pop()(*args)
        )
        collect_replies(store, filings_df, make_uppercase_model(calls), limits=limits)
    assert read_recorded_calls(calls) == names[:3]
    assert collect_replies(
        store, filings_df, make_uppercase_model(calls), limits=limits
    ).count() == len(names)
    assert read_recorded_calls(calls) == names


def test_extracted_fields_match_per_field_regex_search(spark, data_dir):
    filings = sorted(
        pq.read_table(f"{data_dir}/raw_filings.parquet").to_pylist(),
        key=lambda row: row["filing_id"],
    )
    expected = []
    for name, content in {
        row["path"].split("/")[-1]: row["content"] or b"" for row in filings
    }.items():
        pdf_bytes = content if content.startswith(b"%PDF-") else b""
        matches = [
            re.search(
                rf"(?i)\({field.replace('_', ' ')}: ([^)]*)\)".encode(), pdf_bytes
            )
            for field in FIELDS
        ]
        expected.append(
            (
                name,
                "replied" if pdf_bytes else "failed",
                *(match and match[1].decode("latin-1") for match in matches),
            )
        )
    assert_same_rows(extraction.model_extract(spark, data_dir), expected)


def test_amounts_are_scaled_to_millions():
    reply = read_labelled_amounts(
        b"%PDF-1.4 (Amounts in thousands) (Revenue: 110,502) (Net income: n/a)"
    )
    assert json.loads(reply)["income_statement"] == {
        "revenue": 110.502,
        "operating_income": None,
        "net_income": "n/a",
    }


def test_builds_report_from_pdfs_without_message_log(spark, tmp_path):
    page = b"%%PDF-1.4 (Company name: Oak) (Fiscal year: %d) (Document type: 10-K) (Amounts in %s) (Revenue: %s)"
    pages = [page % (2020, b"thousands", b"2,000"), page % (2021, b"millions", b"3")]
    filings = [
        {"filing_id": i, "path": f"{i}.pdf", "content": page}
        for i, page in enumerate(pages)
    ]
    report_df = loading.pdfs_to_report(
        spark, write_tables(tmp_path, raw_filings=filings)
    ).filter("section_no = 1")
    assert collect_rows(report_df.select("company_name", "fiscal_year", "value")) == [
        ("Oak", "2021", 50.0)
    ]


def test_prompt_lists_all_sections_fields_and_units():
    assert all(name in PROMPT for name in (*SECTIONS, *FIELDS, "millions of USD"))


def test_chat_model_runs_in_spark_tasks(spark, tmp_path):
    """Use a file URI as a stub endpoint that always returns the same response."""
    response_path = tmp_path / "response.json"
    response_path.write_text(
        json.dumps(
            {"choices": [{"message": {"content": make_reply_text(revenue=12.5)}}]}
        )
    )
    filings = [
        {"filing_id": 1, "path": "a.pdf", "content": b"%PDF-"},
        {"filing_id": 2, "path": "b.pdf"},
    ]
    input_dir = write_tables(tmp_path, raw_filings=filings)
    extracted_df = extraction.model_extract(
        spark, input_dir, model=ChatModel(response_path.as_uri())
    )
    assert_same_rows(
        extracted_df.select("call_status", "revenue"),
        [("replied", "12.5"), ("failed", None)],
    )


@pytest.fixture
def service(monkeypatch):
    """Mock the hosted model API: raise an HTTP error for each code in `error_codes`, then succeed."""
    error_codes, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if error_codes:
            raise urllib.error.HTTPError(
                request.full_url, error_codes.pop(0), "failed", {}, None
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    return error_codes, requests


CHAT_MODEL = ChatModel(
    "https://model.invalid/chat", "MODEL_KEY", attempts=3, first_pause_seconds=0
)


def test_chat_model_attaches_pdf_and_retries_transient_errors(service):
    error_codes, requests = service
    error_codes += [429, 503]
    assert CHAT_MODEL(b"%PDF-\xff") == "{}"
    body = json.loads(requests[-1].data)
    attachment = body["messages"][1]["content"][0]["file"]["file_data"]
    assert base64.b64decode(attachment.partition(",")[2]) == b"%PDF-\xff"
    assert body["response_format"] == {"type": "json_object"}
    assert [request.get_header("Authorization") for request in requests] == [
        "Bearer made-up-key"
    ] * 3


def test_chat_model_sends_passages_as_text(service):
    CHAT_MODEL.read_passages(
        {
            **models.REQUEST_SETTINGS,
            "lines": [{"text": "Oak"}, {"text": "Revenue was $5"}],
        }
    )
    _, user_message = json.loads(service[1][0].data)["messages"]
    assert [block["text"] for block in user_message["content"]] == [
        "Oak\nRevenue was $5",
        PROMPT,
    ]


@pytest.mark.parametrize("failures, tries", [([400], 1), ([500] * 9, 3)])
def test_chat_model_raises_on_non_retryable_error_or_exhausted_retries(
    service, failures, tries
):
    error_codes, requests = service
    error_codes += failures
    with pytest.raises(urllib.error.HTTPError):
        CHAT_MODEL(b"<p>Revenue: 5</p>")
    assert len(requests) == tries
