"""Tests for inconsistent fact detection and its shuffle volume. All elements are synthetic."""

import pytest

from ledgermill.operators.fact_checks import inconsistent_facts
from ledgermill.schemas import NUMERIC_TAG, TABLE_SCHEMAS
from tests.support import assert_same_rows, collect_plan_metrics

FACTS_SCHEMA = "file_name string, name string, context_ref string, unit_ref string, position int, text string"
SINGLE_VALUE_FACTS = [
    ("a.htm", f"Concept{index}", "c", "usd", index, "1") for index in range(1000)
]


@pytest.fixture
def inconsistent(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})

    def find_inconsistent_facts(rows: list[tuple]):
        facts_df = spark.createDataFrame(rows, FACTS_SCHEMA).selectExpr(
            "*", f"'{NUMERIC_TAG}' AS tag", "6 AS scale"
        )
        empty_df = spark.createDataFrame([], TABLE_SCHEMAS["tagged_elements"])
        return inconsistent_facts(
            empty_df.unionByName(facts_df, allowMissingColumns=True)
        )

    return find_inconsistent_facts


def test_single_value_facts_are_shuffled_once(inconsistent):
    result_df = inconsistent(
        [*SINGLE_VALUE_FACTS, ("a.htm", "Concept0", "c", "usd", 1000, "2")]
    )
    assert sum(collect_plan_metrics(result_df, "shuffleRecordsWritten")) == 1001
    assert_same_rows(result_df, [("a.htm", "Concept0", "c", "usd", 2, 1.0, 2.0)])


def test_hot_key_is_pre_aggregated_before_shuffle(inconsistent):
    hot_key_rows = [
        ("a.htm", "Hot", "c", None, 1000 + index % 3, str(index % 3))
        for index in range(3000)
    ]
    result_df = inconsistent([*SINGLE_VALUE_FACTS, *hot_key_rows])
    assert sum(collect_plan_metrics(result_df, "shuffleRecordsWritten")) < 1100
    assert_same_rows(result_df, [("a.htm", "Hot", "c", None, 3, 0.0, 2.0)])


@pytest.mark.parametrize("copies", [1, 200])
def test_handles_null_keys_and_duplicates_with_and_without_skew(inconsistent, copies):
    rows = [
        *[
            (None, "Nulls", "c", None, position, text)
            for position, text in [(1, "1"), (2, "2"), (None, "3")]
        ],
        (None, "Nulls", "c", None, 3, None),
        *[("b.htm", None, "c", "usd", position, str(position)) for position in (1, 2)],
        *[
            ("b.htm", "NoContext", None, "usd", position, str(position))
            for position in (3, 4)
        ],
        *[
            ("b.htm", "Close", "c", "usd", position, text)
            for position, text in [(5, "1"), (6, "1.0000000001")]
        ],
        *[
            ("b.htm", "OnePlace", "c", "usd", 7, text)
            for text in ("1", "1", "2", "(9)", "")
        ],
    ]
    expected = [
        (None, "Nulls", "c", None, 2, 1.0, 3.0),
        ("b.htm", "OnePlace", "c", "usd", 1, 1.0, 2.0),
    ]
    assert_same_rows(inconsistent([*SINGLE_VALUE_FACTS, *rows * copies]), expected)


def test_empty_input_returns_no_rows(inconsistent):
    assert inconsistent([]).collect() == []
