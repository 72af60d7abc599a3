"""Tests for graph traversal jobs on long chains, and for company name matching."""

import random
import unicodedata
from collections import Counter
from datetime import date
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from ledgermill.operators.companies import similar_company_names
from ledgermill.operators.concepts import inherit_concept_fields
from ledgermill.operators.continuations import continued_text_facts
from ledgermill.operators.graphs import connected_components, find_nearest_sources
from ledgermill.plans import facts, facts_sql, quality
from ledgermill.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table,
    write_tables,
)


def test_connected_components_span_multiple_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    nodes = random.Random(0).sample(range(1000), 260)
    path = nodes[:150]
    star = nodes[150:258]
    pair = nodes[258:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    component_ids = dict(
        collect_rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
    )
    assert [
        len({component_ids[node] for node in component})
        for component in (path, star, pair)
    ] == [1, 1, 1]
    assert sorted(Counter(component_ids.values()).values()) == [2, 108, 150]


@pytest.mark.parametrize("length, batch_size", [(2001, 10_000), (9, 2)])
def test_finds_nearest_source_from_both_ends_of_chain(
    spark, configure, length, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
    names = ["z", *(f"n{i}" for i in range(length - 2)), "a"]
    edges = [
        (*pair, 0)
        for chain in (names, names[::-1], ["cut", "off"])
        for pair in pairwise(chain)
    ]
    sources_df = spark.createDataFrame([("a",), ("z",)], ["name"])
    nearest_df = find_nearest_sources(
        sources_df,
        spark.createDataFrame(edges, ["name", "linked_name", "filer"]),
        "filer",
    )
    assert_same_rows(
        nearest_df,
        [(name, *min((i, "z"), (length - 1 - i, "a"))) for i, name in enumerate(names)],
    )


def test_long_chain_across_filers_converges_in_few_iterations(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    edges_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS filer",
        "stack(2, string(id), string(id + 1), string(id + 1), string(id)) AS (name, linked_name)",
    )
    iterations = []
    nearest_df = find_nearest_sources(
        spark.sql("SELECT '0' AS name"),
        edges_df,
        "filer",
        lambda df: iterations.append(1) or df.limit(0),
    )
    assert_same_rows(nearest_df, [(str(i), i, "0") for i in range(201)])
    assert len(iterations) <= 16


def test_continuations_match_sql_for_large_and_small_files(spark, awkward_dir):
    texts_df = continued_text_facts(
        read_table(spark, awkward_dir, "tagged_elements"), max_walked_links=10
    )
    assert_matches_sql(texts_df, facts_sql.CONTINUED_TEXT_FACTS, awkward_dir)


def test_detects_cycle_at_end_of_long_continuation_chain(spark):
    positions = random.Random(0).sample(range(1, 500), 70)
    rows = [{"position": 0, "tag": "nonnumeric", "text": " ", "continued_at": "0"}]
    for step, position in enumerate(positions):
        link = {
            "element_id": str(step),
            "continued_at": str(step + 1 if step < 69 else 30),
        }
        rows.append(
            {"position": position, "tag": "continuation", "text": f"w{step}\n", **link}
        )
    elements_df = table(
        spark, "tagged_elements", [{"file_name": "a", **row} for row in rows]
    )
    expected = [
        ("a", 0, "Unknown", 71, "loop", " ".join(f"w{step}" for step in range(70)))
    ]
    assert collect_rows(continued_text_facts(elements_df)) == expected
    assert (
        collect_rows(continued_text_facts(elements_df, max_walked_links=0)) == expected
    )


def test_fields_are_inherited_across_concept_renames(spark, tmp_path):
    elements, contexts = [], []

    def add_facts(file_name: str, name: str, *years: int) -> None:
        for year in years:
            context_key = {"file_name": file_name, "context_ref": str(year)}
            elements.append(
                {**context_key, "position": len(elements), "name": name, "text": "5"}
            )
            contexts.append({**context_key, "period_end": date(year, 12, 31)})

    renames = [
        ("B", "n1"),
        ("A", "n1"),
        ("n1", "n2"),
        ("n2", "n3"),
        ("n3", "n4"),
        ("n4", "n2"),
    ]
    for filer, (old_name, new_name) in enumerate(renames):
        add_facts(f"f{filer}-1.htm", old_name, 2020, 2021)
        add_facts(f"f{filer}-2.htm", new_name, 2020, 2021)
    add_facts("g-1.htm", "A", 2020, 2021)
    add_facts("g-1.htm", "same file", 2020, 2021)
    add_facts("g-2.htm", "one period per filer", 2020)
    add_facts("f1-3.htm", "one period per filer", 2021)
    concept_map = [
        {"name": "A", "field": "revenue"},
        {"name": "B", "field": "net_income"},
    ]
    input_dir = write_tables(
        tmp_path,
        tagged_elements=elements,
        fact_contexts=contexts,
        concept_map=concept_map,
    )
    expected = [
        (name, hops, "A", "revenue")
        for name, hops in {"n1": 1, "n2": 2, "n3": 3, "n4": 3}.items()
    ]
    assert_same_rows(facts.inherit_concept_fields(spark, input_dir), expected)


@pytest.mark.parametrize("seed, small_crowd", [(0, 0), (1, 0), (2, 3)])
def test_concept_linking_on_skewed_values_matches_all_pairs_sql(
    spark, tmp_path, seed, small_crowd
):
    rng = random.Random(seed)
    years = range(2018, 2022)
    file_names = [f"{filer}-{i}.htm" for filer in "fg" for i in (1, 1, 1, 1, 2, 3)]
    elements = [
        {
            "file_name": file_name,
            "context_ref": str(year),
            "name": f"n{i:03}",
            "text": rng.choice("1123"),
        }
        for i in range(150)
        for file_name in rng.sample(file_names, rng.choice([1, 1, 1, 2]))
        for year in rng.sample(years, rng.choice([2, 2, 3]))
    ]
    input_dir = write_tables(
        tmp_path,
        tagged_elements=[
            {**element, "position": position}
            for position, element in enumerate(elements)
        ],
        fact_contexts=[
            {**element, "period_end": date(int(element["context_ref"]), 1, 1)}
            for element in elements
        ],
        concept_map=[
            {"name": f"n{i:03}", "field": "revenue"}
            for i in range(0, 150, 4 + 10 * seed)
        ],
    )
    tables = read_tables(
        spark, input_dir, "tagged_elements", "fact_contexts", "concept_map"
    )
    assert_matches_sql(
        inherit_concept_fields(*tables, small_crowd),
        facts_sql.INHERIT_CONCEPT_FIELDS,
        input_dir,
    )


def test_similar_names_match_brute_force_comparison(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    rng = random.Random(0)
    names = {"".join(rng.choices("aé😀 ", k=rng.randrange(6))) for _ in range(250)}
    names |= {"x" * 20_000 + suffix for suffix in ("", "x", "y", "yz", "zy")}
    documents_df = table(
        spark, "gold_documents", [{"company_name": name} for name in names]
    )
    expected = [
        (*pair, 1, 1)
        for pair in combinations(sorted(names), 2)
        if is_one_edit_apart(*sorted(pair, key=len))
    ]
    assert_same_rows(similar_company_names(documents_df), expected)


def test_name_variants_match_grouping_by_normalized_name(spark, data_dir):
    def normalize_name(name: str) -> str:
        normalized = unicodedata.normalize("NFKC", name).lower()
        return "".join(
            c for c in normalized if unicodedata.category(c).startswith(("L", "Nd"))
        )

    filing_counts = Counter(
        pq.read_table(f"{data_dir}/gold_documents.parquet")["company_name"].to_pylist()
    )
    expected = []
    for name in filing_counts:
        group = sorted(
            other
            for other in filing_counts
            if other == name or normalize_name(other) == normalize_name(name) != ""
        )
        expected.append(
            (
                name,
                filing_counts[name],
                normalize_name(name),
                len(group),
                max(group, key=filing_counts.get),
            )
        )
    assert_same_rows(quality.company_name_variants(spark, data_dir), expected)
