"""Tests for Arrow batch size limits in streams with large state. All filings are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from ledgermill.plans import streams
from ledgermill.streaming import statements
from tests.support import collect_rows, write_tables

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(autouse=True)
def refusing_long_batches(spark, configure, monkeypatch):
    """Fail if a stream folds with oversized Arrow batches or does not restore the session's batch size."""
    configure({"spark.sql.shuffle.partitions": "1"})
    fold_by_key = statements.fold_by_key
    original_batch_size = spark.conf.get(ARROW_BATCH_SETTING)

    def check_batch_size(values: pa.Array) -> pa.Array:
        if len(values) > 200:
            raise MemoryError(f"{len(values)} rows in a batch")
        return values

    def fold_with_batch_check(*args, **kwargs):
        folded_df = fold_by_key(*args, **kwargs)
        return folded_df.withColumn(
            "document_id", arrow_udf(check_batch_size, "long")("document_id")
        )

    monkeypatch.setattr(statements, "fold_by_key", fold_with_batch_check)
    yield
    assert spark.conf.get(ARROW_BATCH_SETTING) == original_batch_size


def test_yearly_summary_limits_blocks_per_arrow_batch(spark, tmp_path):
    doc_ids = [*range(600), *range(1024, 65_536, 256)]
    rows = [
        {"id": doc_id, "document_id": doc_id, "fiscal_year": "2020", "revenue": 3000}
        for doc_id in doc_ids
    ]
    input_dir = write_tables(
        tmp_path, gold_documents=rows, income_statements=rows, cash_flows=rows
    )
    summary_df = streams.stream_summary_statistics(spark, input_dir)
    assert collect_rows(summary_df.select("filings", "avg_revenue_billions")) == [
        (len(rows), 3.0)
    ]


def test_revenue_growth_limits_companies_per_arrow_batch(spark, tmp_path):
    documents = [
        {"id": doc_id, "company_name": str(doc_id // 2), "fiscal_year": "2020"}
        for doc_id in range(600)
    ]
    income = [
        {"id": doc_id, "document_id": doc_id, "revenue": 100 + doc_id % 2}
        for doc_id in range(600)
    ]
    input_dir = write_tables(
        tmp_path, gold_documents=documents, income_statements=income
    )
    growth_df = streams.stream_revenue_growth(spark, input_dir)
    assert collect_rows(growth_df.groupBy("revenue_growth_percent").count()) == [
        (1.0, 300)
    ]
