"""Streaming analyses that update incrementally as documents and statements arrive."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, shiftright
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.analyses import (
    FILING_COLUMNS,
    FILING_ORDER,
    COMPANY_PARTITION_KEYS,
    sum_combination_terms,
    join_documents,
    compute_means_in_billions,
    require_prior_period,
    rounded_percent_change,
    build_statement_terms,
)
from ledgermill.operators.exact_sums import sum_terms, split_key_and_sum_columns
from ledgermill.operators.ordering import with_lag
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import CASH, DOCUMENTS_TABLE, INCOME
from ledgermill.scratch import materialize
from ledgermill.sinks.partitioned import PartitionedTable, id_run
from ledgermill.sinks.store import Transaction
from ledgermill.streaming.folding import SIGN_COLUMN, STATES_PER_BATCH, fold_by_key
from ledgermill.streaming.job import StreamingJob

# Segment key: each company's series is split into segments by fiscal year and document id range.
STRETCH = (*COMPANY_PARTITION_KEYS, "fiscal_year", "id_run")
# Each state entry holds the totals for a block of 2**DOCUMENT_BLOCK_BITS consecutive document ids.
DOCUMENT_BLOCK_BITS = 8


def _get_segment_boundaries(statements: pa.Table) -> pa.Table:
    """Return the first and last statement of each segment."""
    rows = statements.sort_by(
        [(name, "ascending") for name in (*COMPANY_PARTITION_KEYS, *FILING_ORDER)]
    )
    key_changes = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() for name in STRETCH
    ]
    is_boundary = np.concatenate([[True], np.any(key_changes, axis=0), [True]])
    return rows.filter(is_boundary[1:] | is_boundary[:-1])


def _sum_by_document(terms: pa.Table) -> pa.Table:
    key_columns, sum_columns = split_key_and_sum_columns(
        terms.column_names, ["block", "document_id", "fiscal_year"]
    )
    totals = terms.group_by(key_columns, use_threads=False).aggregate(
        [(name, "sum") for name in sum_columns]
    )
    return totals.rename_columns({f"{name}_sum": name for name in sum_columns})


class RevenueGrowthTracker(StreamingJob):
    """Track revenue growth per statement. A late-arriving statement updates or removes its successor's result.

    Spark does not support `lag` on streams, so each company's state holds the first and last statement of every
    segment, which for most companies is the whole series. A new statement's neighbours are either in that state or in
    its own segment, and therefore in the partition it is written to. Each micro-batch recomputes only its own
    statements and their immediate successors.
    """

    STREAMED, STATIC = (INCOME.table,), (DOCUMENTS_TABLE,)
    ARROW_BATCH_ROWS = STATES_PER_BATCH
    SERIES = PartitionedTable(
        "revenue_series", ("statement_id",), id_run("document_id")
    )

    def start(
        self, income_statements: DataFrame, documents: DataFrame
    ) -> StreamingQuery:
        """Start the query, dropping statements with no match in the static `documents` (not shuffled if bucketed)."""
        joined_df = join_documents(income_statements, documents, DataFrame.join)
        incoming_df = joined_df.selectExpr(
            *COMPANY_PARTITION_KEYS,
            *FILING_ORDER,
            "revenue",
            f"{self.SERIES.locality} AS id_run",
        )
        boundaries_df = fold_by_key(
            incoming_df, *COMPANY_PARTITION_KEYS, _get_segment_boundaries
        )
        combined_df = incoming_df.unionByName(boundaries_df, allowMissingColumns=True)
        return self._publish(
            combined_df.withColumn("is_new", isnull(SIGN_COLUMN)).drop(SIGN_COLUMN),
            self._write_batch,
        )

    def _write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        statement_columns = batch_df.drop("is_new").columns
        if self.SERIES.name in txn:
            existing_df = self.SERIES.read(txn, batch_df.filter("is_new")).withColumn(
                "id_run", expr(self.SERIES.locality)
            )
            same_segment_df = skew_join(
                existing_df,
                batch_df.filter("is_new").select(*STRETCH).distinct(),
                STRETCH,
                "left_semi",
            )
            batch_df = batch_df.unionByName(
                same_segment_df.selectExpr(*statement_columns, "false AS is_new")
            )
        deduplicated_df = materialize(
            batch_df.groupBy(statement_columns).agg(F.max("is_new").alias("is_new"))
        )
        lagged_df = with_lag(
            deduplicated_df, COMPANY_PARTITION_KEYS, FILING_ORDER, ["revenue", "is_new"]
        )
        updates_df = lagged_df.filter("is_new OR previous_is_new").select(
            *FILING_COLUMNS,
            "document_id",
            "revenue",
            "previous_revenue",
            rounded_percent_change("revenue", "revenue_growth_percent"),
        )
        self.SERIES.upsert(txn, materialize(updates_df))

    def result(self) -> DataFrame:
        series_df = self.SERIES.read(self.store.current())
        return require_prior_period(series_df, "revenue").select(
            *FILING_COLUMNS, "revenue_growth_percent"
        )


class YearlySummaryAggregator(StreamingJob):
    """Compute mean revenue, net income and operating cash flow per fiscal year from three streams in any arrival order.

    A stream-stream join would buffer every row and produce every combination, so the state holds exact per-document
    totals instead. Each micro-batch retracts its documents' previous contributions from the yearly sums and adds the
    updated ones. There is no intermediate rounding, so the means are bit-identical to those of the batch job.
    """

    STREAMED = (DOCUMENTS_TABLE, INCOME.table, CASH.table)
    ARROW_BATCH_ROWS = STATES_PER_BATCH
    SUMS = "yearly_sums"

    def start(
        self, documents: DataFrame, income_statements: DataFrame, cash_flows: DataFrame
    ) -> StreamingQuery:
        streams = [
            documents.selectExpr("id AS document_id", "fiscal_year"),
            build_statement_terms(income_statements, INCOME),
            build_statement_terms(cash_flows, CASH),
        ]
        unioned_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
        keyed_df = unioned_df.withColumn(
            "block", shiftright("document_id", DOCUMENT_BLOCK_BITS)
        )

        def write_batch(txn: Transaction, totals_df: DataFrame) -> None:
            source_dfs = [
                totals_df.select(SIGN_COLUMN, *stream.columns).dropna()
                for stream in streams
            ]
            joined_df = reduce(
                lambda left, right: left.join(right, ["document_id", SIGN_COLUMN]),
                source_dfs,
            )
            sums_df = sum_combination_terms(
                joined_df, ["fiscal_year"], col(SIGN_COLUMN)
            )
            if self.SUMS in txn:
                sums_df = sum_terms(
                    sums_df.union(txn.read(self.SUMS)), ["fiscal_year", "figure"]
                )
            txn.replace(self.SUMS, sums_df)

        return self._publish(
            fold_by_key(keyed_df, "block", _sum_by_document, retract=True), write_batch
        )

    def result(self) -> DataFrame:
        return compute_means_in_billions(
            self.store.current().read(self.SUMS), ["fiscal_year"]
        )
