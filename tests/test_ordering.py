"""Window operations over series split into blocks must match plain windows and distribute the work."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import ceil, col

from ledgermill.operators.ordering import (
    BLOCK_COLUMN,
    value_at_rank,
    compute_value_ranks,
    with_block_number,
    with_lag,
    with_row_number,
    with_exclusive_prefix_sum,
)
from ledgermill.scratch import materialize
from tests.support import assert_same_rows, collect_rows

RNG = random.Random(0)
ROWS = [
    (
        RNG.choice(["hot", "hot", 'ho"t\n😀', None, f"cold{RNG.randrange(500)}"]),
        RNG.choice(["2023", "2023", "", "é"]),
        2**62 - i,
        RNG.choice([None, 0.0, RNG.random()]),
    )
    for i in range(12_000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.createDataFrame(ROWS, "name string, year string, id bigint, value double")
    )


@pytest.mark.parametrize("series", [["name"], []])
def test_lag_crosses_block_boundaries(rows, series):
    def get_series_key(row: tuple) -> str:
        return repr(row[: len(series)])

    expected = []
    for _, group_rows in groupby(
        sorted(ROWS, key=lambda row: (get_series_key(row), *row[1:3])), get_series_key
    ):
        group_rows = list(group_rows)
        expected += [
            (row[2], prev_row[3])
            for row, prev_row in zip(group_rows, [(None,) * 4, *group_rows])
        ]
    assert_same_rows(
        with_lag(rows, series, ["year", "id"], ["value"]).select(
            "id", "previous_value"
        ),
        expected,
    )


def test_prefix_sum_crosses_block_boundaries(rows):
    running_totals, expected = Counter(), []
    for _, year, row_id, _ in sorted(ROWS, key=lambda row: row[2]):
        expected.append((row_id, running_totals[year]))
        running_totals[year] += row_id % 7
    result_df = with_exclusive_prefix_sum(
        rows.withColumn("size", col("id") % 7), ["year"], ["id"], "size", "before"
    )
    assert_same_rows(result_df.select("id", "before"), expected)


def test_only_hot_keys_are_split_into_multiple_blocks(rows):
    block_sizes = Counter(
        collect_rows(
            with_block_number(rows, ["name"], ["year", "id"]).select(
                "name", BLOCK_COLUMN
            )
        )
    )
    assert max(block_sizes.values()) < len(ROWS) / 10
    blocks_per_name = Counter(name for name, _ in block_sizes)
    assert all(
        num_blocks == 1
        for name, num_blocks in blocks_per_name.items()
        if str(name).startswith("cold")
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_independent_of_partitioning(rows, partitions):
    numbered_df = with_row_number(
        rows.repartition(partitions), ["year", "id"], "number", first=10
    )
    expected = [
        (row[2], row_number)
        for row_number, row in enumerate(sorted(ROWS, key=lambda row: row[1:3]), 10)
    ]
    assert_same_rows(numbered_df.select("id", "number"), expected)


def test_exact_quantiles_with_many_ties(rows):
    ranks_by_year = compute_value_ranks(
        rows.dropna(subset="value"), ["year"], "value"
    ).groupBy("year")
    quartiles_df = ranks_by_year.agg(
        *[value_at_rank("value", ceil(col("total") * q / 4)) for q in (1, 3)]
    )
    for year, *quartiles in collect_rows(quartiles_df):
        values = sorted(row[3] for row in ROWS if row[1] == year and row[3] is not None)
        assert quartiles == [values[(len(values) * q + 3) // 4 - 1] for q in (1, 3)]
