"""Tests for pages of unclosed elements, whose total text is quadratic in page size. All pages are synthetic and malformed."""

import time
import tracemalloc
import zlib
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from ledgermill.functions.markup import ELEMENT_FIELDS, ElementSelection, find_elements
from ledgermill.operators import name_filter
from ledgermill.operators.facts import (
    extract_elements,
    records_from_facts,
    records_from_html,
)
from ledgermill.operators.name_filter import NameFilter
from ledgermill.operators.pages import BATCH_CHARS, expand_pages
from ledgermill.plans import facts, loading, steps
from ledgermill.schemas import FACT_TAGS, HEADER_FIELDS, TEXT_TAG
from ledgermill.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_data_dir,
    table,
    write_tables,
)

FILLER_TEXT = "some words "
CONCEPT_MAP = [{"name": name, "field": name} for name in (*HEADER_FIELDS, "revenue")]


def make_unclosed_tags(count: int, attributes: str = "") -> str:
    return f"<ix:nonNumeric{attributes}>{FILLER_TEXT}" * count


def test_large_page_of_unclosed_tags_is_fully_parsed_in_bounded_memory():
    count, lengths, peak_arrow_bytes = 40_400, [], 0
    pages = pa.record_batch({"file_name": ["a"], "html": [make_unclosed_tags(count)]})
    assert pages.nbytes > 1 << 20
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    for batch in expand_pages([pages], find_elements, pa.struct(ELEMENT_FIELDS)):
        lengths += pc.binary_length(batch["text"]).to_pylist()
        peak_arrow_bytes = max(
            peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
        )
    peak_python_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        lengths == [len(FILLER_TEXT) * remaining for remaining in range(count, 0, -1)]
        and sum(lengths) > 8e9
    )
    assert peak_arrow_bytes < 8 * BATCH_CHARS and peak_python_bytes < 8 * BATCH_CHARS


def test_nested_text_is_published_untruncated_in_bounded_row_groups(
    spark, tmp_path, store
):
    count = 7000
    input_dir = write_tables(
        tmp_path / "in",
        html_filings=[{"file_name": "a", "html": make_unclosed_tags(count)}],
    )
    facts.html_to_facts(spark, input_dir, store.root)
    published_df = store.current().read("facts")
    expected = [
        (position, zlib.crc32((FILLER_TEXT * (count - position)).strip().encode()))
        for position in range(count)
    ]
    assert_same_rows(published_df.select("position", crc32("value_text")), expected)
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in published_df.inputFiles()
    ]
    row_group_sizes = [
        footer.row_group(i).total_byte_size
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) > 250e6 and max(row_group_sizes) < 100e6


@pytest.mark.parametrize("attributes", ["", " name=company_name", " name=revenue"])
def test_jobs_that_skip_nested_text_run_in_linear_time(spark, tmp_path, attributes):
    """Extracting the text of every element on this page would produce 500 GB."""
    count = 300_000
    headers = "".join(
        f"<ix:nonNumeric name={name}>{name}</ix:nonNumeric>" for name in HEADER_FIELDS
    )
    page = f"{headers}{make_unclosed_tags(count, attributes)}<ix:nonFraction name=revenue scale=6>1,5"
    input_dir = write_tables(
        tmp_path,
        html_filings=[{"file_name": "a", "html": page}],
        concept_map=CONCEPT_MAP,
    )
    start_time = time.perf_counter()
    assert collect_rows(
        steps.numeric_facts(spark, input_dir).select("position", "value_num")
    ) == [(count + 3, 15.0)]
    assert collect_rows(
        loading.html_to_gold_tables(spark, input_dir).select(*HEADER_FIELDS, "revenue")
    ) == [(*HEADER_FIELDS, 15.0)]
    assert time.perf_counter() - start_time < 120


TAGS = [f"<ix:{tag}{name}>" for tag in FACT_TAGS for name in ("", " name=a", " name=b")]


@given(
    st.lists(
        st.sampled_from([*TAGS, *(f"</ix:{tag}>" for tag in FACT_TAGS), "1", "x"]),
        max_size=16,
    ),
    st.dictionaries(
        st.sampled_from(FACT_TAGS), st.none() | st.sets(st.sampled_from("ab"))
    ),
    st.booleans(),
)
def test_element_selection_matches_filtering_all_elements(
    fragments, names_by_tag, first_texts
):
    find = partial(find_elements, "".join(fragments))
    expected = {}
    for element in find():
        tag, name = element["tag"], element.get("name")
        if tag in names_by_tag and (
            names_by_tag[tag] is None or name in names_by_tag[tag]
        ):
            expected.setdefault(
                name if first_texts and tag == TEXT_TAG else element["position"],
                element,
            )
    assert list(
        find(ElementSelection(names=names_by_tag, first_texts=first_texts))
    ) == list(expected.values())


@pytest.mark.parametrize("slots", [name_filter.SLOTS, 70])
def test_pushdown_does_not_change_records_even_with_hash_collisions(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(name_filter, "SLOTS", slots)
    filings_df, concept_map_df = read_tables(
        spark, get_sample_data_dir("sf0.01"), "html_filings", "concept_map"
    )
    expected_df = records_from_facts(
        extract_elements(filings_df, keep_untagged=True), concept_map_df
    )
    assert_same_rows(
        records_from_html(filings_df, concept_map_df).drop("reason"), expected_df
    )


def test_name_filter_has_no_false_negatives_and_few_false_positives(spark):
    names = ["", "Ünïcode:名", *(f"fin:Concept{i}" for i in range(2000))]
    concept_filter = NameFilter.of(
        table(spark, "concept_map", [{"name": name} for name in (*names, None)])
    )
    assert all(name in concept_filter for name in names) and None not in concept_filter
    assert sum(f"own:Concept{i}" in concept_filter for i in range(10_000)) < 20
