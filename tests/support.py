"""Helpers for building small test tables and comparing results."""

import io
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.schemas import (
    DOCUMENTS_TABLE,
    METRICS,
    SECTIONS,
    STATEMENTS,
    TABLE_SCHEMAS,
)

FIXED_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)

# Defaults for non-nullable columns that a test does not set.
COLUMN_DEFAULTS = {
    "created_at": FIXED_TIMESTAMP,
    "modified_at": FIXED_TIMESTAMP,
    "received_at": FIXED_TIMESTAMP,
    "document_type": "10-K",
    "tag": "nonfraction",
    "priority": 1,
    "turn": 1,
}


def get_sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, skipping the test if an optional dataset is missing."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if not name.startswith("sf") and not data_dir.is_dir():
        pytest.skip(f"The optional sample {name} is not there.")
    return str(data_dir)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null, or defaulted if non-nullable."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist([{**COLUMN_DEFAULTS, **row} for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet and return the directory. All other declared tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_gold_rows(filings: list[dict]) -> dict[str, list[dict]]:
    """Build rows for the four gold tables from flat records, assigning sequential IDs from 1."""
    rows = [
        {"id": row_id, "document_id": row_id, **filing}
        for row_id, filing in enumerate(filings, 1)
    ]
    return {
        name: list(rows)
        for name in (DOCUMENTS_TABLE, *(statement.table for statement in STATEMENTS))
    }


def make_reply_text(**overrides) -> str:
    """Build a synthetic model reply containing a complete record, with the given field overrides."""
    record = {
        "company_name": "Alder Works",
        "fiscal_year": "2020",
        "document_type": "10-K",
    }
    record |= dict.fromkeys(METRICS, 1) | overrides
    return json.dumps(
        {
            section: {name: record[name] for name in names}
            for section, names in SECTIONS.items()
        }
    )


def message(
    message_id: int,
    filing_id: int,
    text: str | None,
    role: str = "assistant",
    **columns,
) -> dict:
    """Build a synthetic chat message row."""
    content = [{"type": "text", "text": text}]
    return {
        "message_id": message_id,
        "filing_id": filing_id,
        "role": role,
        "content": content,
        **columns,
    }


def write_run_input(data_dir: Path, replies: dict[str, str], **other_tables) -> str:
    """Write an input directory with one raw filing and one model reply for each file name in `replies`."""
    filings = [
        {"filing_id": filing_id, "path": f"in/{name}"}
        for filing_id, name in enumerate(replies)
    ]
    messages = [
        message(filing_id, filing_id, reply)
        for filing_id, reply in enumerate(replies.values())
    ]
    return write_tables(
        data_dir, raw_filings=filings, model_messages=messages, **other_tables
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the DataFrame and return the given Spark metric for each physical plan node that reports it."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if node.metrics().contains(metric):
                values.append(node.metrics().apply(metric).value())
    return values


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, "documents", "benchmark"):
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _flatten_value(value) -> tuple:
    if isinstance(value, (dict, tuple)):
        return tuple(
            leaf
            for item in (value.values() if isinstance(value, dict) else value)
            for leaf in _flatten_value(item)
        )
    return (
        (
            value.replace(tzinfo=value.tzinfo or UTC)
            if isinstance(value, datetime)
            else value
        ),
    )


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as flat tuples, preserving their order."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _flatten_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _sort_for_comparison(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that differ in those columns."""
    column_order = sorted(
        range(len(rows[0]) if rows else 0),
        key=lambda i: any(isinstance(row[i], float) for row in rows),
    )

    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, float(f"{value:.7g}") if isinstance(value, float) else value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both contain the same rows, including duplicates, ignoring order and floating-point error."""
    actual = _sort_for_comparison(collect_rows(actual))
    expected = _sort_for_comparison(collect_rows(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
