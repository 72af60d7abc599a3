"""Streaming jobs whose source tables are landing directories of Parquet files.

Each job processes the files it has not seen yet and returns its result table. Rerun it with the same `output_dir`
to resume from its checkpoint, including after a crash.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_tables, read_table_stream
from ledgermill.streaming.filings import FactAppender, FilingRegistry, RecordAssembler
from ledgermill.streaming.job import StreamingJob
from ledgermill.streaming.replies import (
    ExtractionHealthMonitor,
    OverdueRequestTracker,
    RecordLoader,
)
from ledgermill.streaming.statements import (
    RevenueGrowthTracker,
    YearlySummaryAggregator,
)


@dataclass(frozen=True)
class StreamInputOptions:
    """Source options: the landing directory (defaults to the data directory) and the files per micro-batch."""

    landing_dir: str | None = None
    files_per_batch: int = 1000


def _run_available_now[Job: StreamingJob](
    job_type: type[Job],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    intake: StreamInputOptions,
) -> Job:
    job = job_type(TableStore(spark, output_dir))
    landing_dir = intake.landing_dir or data_dir
    streams = [
        read_table_stream(spark, landing_dir, name, intake.files_per_batch)
        for name in job.STREAMED
    ]
    job.start(*streams, *read_tables(spark, data_dir, *job.STATIC)).awaitTermination()
    return job


def stream_latest_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Track the latest filing for each file name."""
    return _run_available_now(
        FilingRegistry, spark, data_dir, output_dir, intake
    ).result()


def stream_html_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Append facts from new HTML filings to the fact table, and return that table aggregated by file and concept."""
    return _run_available_now(
        FactAppender, spark, data_dir, output_dir, intake
    ).facts_per_concept()


def stream_records_from_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Update each filing's metrics from the highest-ranked tagged elements received so far."""
    return _run_available_now(
        RecordAssembler, spark, data_dir, output_dir, intake
    ).result()


def stream_load_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Maintain a validated record for each filing from its latest model reply."""
    return _run_available_now(
        RecordLoader, spark, data_dir, output_dir, intake
    ).result()


def stream_extraction_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Track the hourly rate at which the model fails to return JSON."""
    return _run_available_now(
        ExtractionHealthMonitor, spark, data_dir, output_dir, intake
    ).result()


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Track requests that received no reply within ten minutes."""
    return _run_available_now(
        OverdueRequestTracker, spark, data_dir, output_dir, intake
    ).result()


def stream_revenue_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Update revenue growth incrementally, handling income statements that arrive out of order."""
    return _run_available_now(
        RevenueGrowthTracker, spark, data_dir, output_dir, intake
    ).result()


def stream_summary_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: StreamInputOptions = StreamInputOptions(),
) -> DataFrame:
    """Maintain averages per fiscal year as documents, income statements and cash flows arrive independently."""
    return _run_available_now(
        YearlySummaryAggregator, spark, data_dir, output_dir, intake
    ).result()
