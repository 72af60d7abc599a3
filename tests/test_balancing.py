"""Tests for selecting facts that satisfy the balance sheet equation. All filings are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ledgermill.operators import balancing
from ledgermill.operators.facts import select_balancing_facts, records_from_html
from ledgermill.schemas import BALANCE
from tests.support import assert_same_rows, collect_rows, table

# Each field has a primary and a fallback concept, such as A1 and A2.
CONCEPT_MAP = [
    {"name": f"{prefix}{priority}", "field": field, "priority": priority}
    for prefix, field in zip("ALE", BALANCE.metrics)
    for priority in (1, 2)
]


def is_balanced(
    assets: float, liabilities: float, equity: float, tolerance: float
) -> bool:
    return abs(assets - liabilities - equity) <= tolerance * max(
        abs(assets), abs(liabilities), abs(equity)
    )


def brute_force_balance(facts: list[tuple[str, float]], tolerance: float) -> tuple:
    ranked = [
        sorted(
            (name, position, value)
            for position, (name, value) in enumerate(facts)
            if name[0] == prefix
        )
        for prefix in "ALE"
    ]
    top_ranked = tuple(
        candidates[0] if candidates else (None, None, None) for candidates in ranked
    )
    balanced = next(
        (
            triple
            for triple in product(*ranked)
            if is_balanced(*(fact[2] for fact in triple), tolerance)
        ),
        None,
    )
    status = (
        ("kept" if balanced == top_ranked else "changed")
        if balanced
        else "unbalanced" if all(ranked) else "incomplete"
    )
    return (
        status,
        *(fact[2] for fact in balanced or top_ranked),
        *(fact[1] for fact in balanced or top_ranked),
    )


def make_element_tables(spark, filings: dict[str, list[tuple]]):
    rows = [
        {
            "file_name": file_name,
            "position": position,
            "name": name,
            "text": str(value),
            "scale": 6,
        }
        for file_name, facts in filings.items()
        for position, (name, value) in enumerate(facts)
    ]
    return table(spark, "tagged_elements", rows + rows[::3]), table(
        spark, "concept_map", CONCEPT_MAP
    )


AMOUNT_STRATEGY = st.integers(-9, 9).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
AMOUNT_LIST_STRATEGY = st.lists(AMOUNT_STRATEGY, min_size=1, max_size=7)


@settings(max_examples=400, deadline=None)
@given(
    AMOUNT_LIST_STRATEGY,
    AMOUNT_LIST_STRATEGY,
    AMOUNT_LIST_STRATEGY,
    st.sampled_from([0, 1e-9, 0.1, 0.9]),
)
def test_nearest_equity_search_matches_exhaustive_search(
    assets, liabilities, equity, tolerance
):
    amount_lists = (assets, liabilities, equity)
    index_triples = product(*(range(len(amounts)) for amounts in amount_lists))
    expected = next(
        (
            indices
            for indices in index_triples
            if is_balanced(*map(list.__getitem__, amount_lists, indices), tolerance)
        ),
        None,
    )
    assert (
        balancing.find_first_balanced_triple(*map(np.array, amount_lists), tolerance)
        == expected
    )


def test_selects_expected_facts_for_example_filings(spark):
    filings = {
        "agrees": [("A1", 0.3), ("L1", 0.1), ("E1", 0.2)],
        "last year's equity first": [
            ("A1", 10),
            ("L1", 6),
            ("E1", 3),
            ("E1", 4),
            ("A1", 8),
            ("L1", 5),
        ],
        "priority before position": [
            ("A2", 8),
            ("L1", 5),
            ("E1", 3),
            ("A1", 7),
            ("E2", 2),
            ("E2", 2),
            ("E1", "n/a"),
        ],
        "zeros": [("A1", 1), ("A1", 0), ("L1", 0), ("E1", "-0")],
        "never": [("A1", 1), ("L1", 2), ("E1", 3), ("E1", -1.001)],
        "no equity": [("A1", 1), ("L1", 1)],
        "nothing mapped": [("Other", 1)],
    }
    expected = [
        ("kept", 0.3, 0.1, 0.2, 0, 1, 2),
        ("changed", 10.0, 6.0, 4.0, 0, 1, 3),
        ("changed", 7.0, 5.0, 2.0, 3, 1, 4),
        ("changed", 0.0, 0.0, 0.0, 1, 2, 3),
        ("unbalanced", 1.0, 2.0, 3.0, 0, 1, 2),
        ("incomplete", 1.0, 1.0, None, 0, 1, None),
        ("incomplete", *[None] * 6),
    ]
    assert_same_rows(
        select_balancing_facts(*make_element_tables(spark, filings)),
        list(zip(filings, expected)),
    )


@pytest.mark.parametrize("tolerance, chunk_amounts", [(1e-9, 2), (0.01, 5)])
def test_random_filings_match_brute_force_regardless_of_chunk_size(
    spark, tolerance, chunk_amounts
):
    rng = random.Random(chunk_amounts)
    concepts = [row["name"] for row in CONCEPT_MAP]
    filings = {
        str(i): [
            (rng.choice(concepts), rng.randint(-spread, 3 * spread) / 10)
            for _ in range(1 + i % 50)
        ]
        for i, spread in enumerate([5, 100, 2000] * 60)
    }
    expected = [
        (name, *brute_force_balance(facts, tolerance))
        for name, facts in filings.items()
    ]
    assert {row[1] for row in expected} >= {"changed", "unbalanced", "incomplete"}
    assert_same_rows(
        select_balancing_facts(
            *make_element_tables(spark, filings), tolerance, chunk_amounts
        ),
        expected,
    )


def test_large_filing_search_prunes_tiles_and_spreads_across_partitions(
    spark, monkeypatch
):
    """All amounts except the last assets fact are odd, so only that fact can balance."""
    rng = random.Random(0)
    count = 6000
    tile_dfs = []
    original_tiles = balancing._tiles
    facts = [
        (name, 2 * rng.randrange(10**7) + 1)
        for name in ("L1", "E1", "A1")
        for _ in range(count)
    ]
    facts.append(("A1", facts[0][1] + facts[count][1]))
    monkeypatch.setattr(
        balancing,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    result = select_balancing_facts(
        *make_element_tables(spark, {"huge": facts}), chunk_amounts=500
    ).first()
    assert (result.status, *result[-3:]) == ("changed", 3 * count, 0, count)
    partition_sizes = [
        row["count"]
        for row in tile_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) < 12**3 / 5
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_records_from_html_balances_only_when_enabled(spark):
    facts = [("A1", 10), ("L1", 6), ("E1", 3), ("E1", 4)]
    html = "".join(
        f"<ix:nonFraction name={name} scale=6>{value}</ix:nonFraction>"
        for name, value in facts
    )
    tables = table(spark, "html_filings", [{"file_name": "a", "html": html}]), table(
        spark, "concept_map", CONCEPT_MAP
    )
    assert collect_rows(records_from_html(*tables).select(*BALANCE.metrics)) == [
        (10.0, 6.0, 3.0)
    ]
    assert collect_rows(
        records_from_html(*tables, balanced=True).select(*BALANCE.metrics)
    ) == [(10.0, 6.0, 4.0)]
