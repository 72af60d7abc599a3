"""Tests for extracting records from narrative text. Apart from the sample data, all texts and labels are synthetic."""

import re

import pyarrow.parquet as pq

from ledgermill.learning.narratives import extract_narrative_records
from ledgermill.plans import loading
from ledgermill.schemas import GOLD_TABLES, METRICS
from ledgermill.sinks.gold import LOADED_RECORDS_TABLE
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_data_dir,
    collect_plan_metrics,
    table,
    write_tables,
)


def parse_first_amount(line: str) -> float | None:
    match = re.search(r"(\(?)\$([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)", line)
    return match and float(match[2].replace(",", "")) * (-1 if match[1] else 1)


def test_extracted_values_match_held_out_statement_rows(spark):
    input_dir = get_sample_data_dir("sf0.01")
    recall_hits = []
    precision_hits = []
    records = {
        row.file_name: row
        for row in loading.narrative_to_gold_tables(spark, input_dir).collect()
    }
    filings = pq.read_table(f"{input_dir}/reworded_texts.parquet").to_pylist()
    assert len(records) == len(filings)
    for filing in filings:
        lines = (filing["text"] or "").lower().split("\n")
        for metric in METRICS:
            label, actual = (
                metric.replace("_", " "),
                records[filing["file_name"]][metric],
            )
            expected = next(
                (
                    parse_first_amount(line)
                    for line in lines
                    if line.startswith(f"{label}\t")
                ),
                None,
            )
            if expected is not None:
                matching_lines = (
                    line
                    for line in lines
                    if "\t" not in line and parse_first_amount(line) == expected
                )
                recall_hits += [actual == expected] * any(
                    label not in line for line in matching_lines
                )
                precision_hits += [actual == expected] * (actual is not None)
    assert (
        len(recall_hits) > 200
        and sum(recall_hits) >= 0.95 * len(recall_hits)
        and sum(precision_hits) >= 0.98 * len(precision_hits)
    )


def test_loads_valid_narratives_and_quarantines_null_headers(spark, tmp_path, store):
    metric_by_phrase = {
        "Takings": "revenue",
        "The bottom line": "net_income",
        "Rent": None,
    }
    labelled_rows = [
        {"passage": f"{phrase} came to $1.", "metric": metric}
        for phrase, metric in metric_by_phrase.items()
    ]
    narrative = "Rent came to $2.\r\nTakings came to $1,204.5, against $9.\n"
    narrative += "The bottom line came to ($8).\nTakings came to $3."
    texts = {
        "whole": f"Takings\t$7 in fiscal 1999\n Oak \nFor FISCAL 20215\n{narrative}",
        "endless": f"\nfiscal 2020\nTakings came to ${'9' * 400}.",
        "no year": f"Elm\n{narrative}",
        "only rows": "Takings\t$7 in fiscal 1999",
        "empty": "",
        "null": None,
    }
    text_rows = [{"file_name": name, "text": text} for name, text in texts.items()]
    input_dir = write_tables(
        tmp_path, reworded_texts=text_rows, labelled_passages=labelled_rows
    )
    loaded_df = loading.narrative_to_gold_tables(spark, input_dir, store.root)
    expected = [
        ("whole", True, " Oak ", "2021", "10-K", 1204.5, None, -8.0),
        ("endless", True, "", "2020", "10-K", None, None, None),
        ("no year", False, "Elm", None, "10-K", 1204.5, None, -8.0),
        *(
            (name, False, None, None, "10-K", None, None, None)
            for name in ("only rows", "empty", "null")
        ),
    ]
    assert_same_rows(loaded_df.select(loaded_df.columns[:8]), expected)
    assert [store.current().read(name).count() for name in GOLD_TABLES] == [2] * 4
    assert (
        collect_rows(store.current().read("quarantine").select("reason"))
        == [("null_header",)] * 4
    )


def test_task_peak_memory_does_not_grow_with_phrase_count(spark):
    words = [
        first + second
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    ]
    phrase_rows = [(word, "revenue", 0.7) for word in words]
    phrases_df = spark.createDataFrame(
        phrase_rows, "phrase string, metric string, confidence double"
    )

    def measure_peak_memory(num_lines: int) -> int:
        text = "\n".join(f"{' '.join(words)} ${i}" for i in range(num_lines))
        texts_df = table(spark, "reworded_texts", [{"file_name": "a", "text": text}])
        return max(
            collect_plan_metrics(
                extract_narrative_records(texts_df, phrases_df), "peakMemory"
            )
        )

    assert measure_peak_memory(400) < measure_peak_memory(4) + (16 << 20)


def test_reading_loaded_tables_uses_one_sort_per_table_and_no_hash_table(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_rows = [
        {"file_name": f"{i}", "text": f"Oak\nfiscal 2020\nTakings came to ${i}."}
        for i in range(9)
    ]
    labelled_rows = [{"passage": "Takings came to $1.", "metric": "revenue"}]
    input_dir = write_tables(
        tmp_path, reworded_texts=text_rows, labelled_passages=labelled_rows
    )
    loaded_df = loading.narrative_to_gold_tables(spark, input_dir)
    assert len(collect_plan_metrics(loaded_df, "peakMemory")) == len(
        [*GOLD_TABLES, LOADED_RECORDS_TABLE]
    )
    assert_same_rows(
        loaded_df.select("file_name", "revenue"), [(f"{i}", float(i)) for i in range(9)]
    )
