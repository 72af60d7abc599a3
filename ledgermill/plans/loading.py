"""Jobs that load records into an output directory. Each job publishes its outputs atomically."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, unix_seconds

from ledgermill.functions.times import normalize_run_time
from ledgermill.learning.narratives import extract_narrative_records
from ledgermill.learning.wording import learn_metric_phrases
from ledgermill.models import Model, read_labelled_amounts
from ledgermill.operators import records as record_steps
from ledgermill.operators.company_years import joined_statements
from ledgermill.operators.facts import records_from_html
from ledgermill.operators.merging import get_merged_documents
from ledgermill.operators.records import (
    accepted,
    assign_ids,
    extract_records,
    parse_replies,
    rejected,
)
from ledgermill.schemas import DOCUMENTS_TABLE, FIELDS
from ledgermill.scratch import materialize
from ledgermill.session import run_concurrently
from ledgermill.sinks import gold
from ledgermill.sinks.exports import (
    RESULTS_JSON_TABLE,
    replace_report,
    replace_results_json,
    read_report,
    invalidate_derived_outputs,
)
from ledgermill.sinks.replies import CallLimits, collect_replies
from ledgermill.sinks.snapshots import add_snapshots, read_all_snapshots
from ledgermill.sinks.store import TableStore, Version
from ledgermill.sources.tables import (
    read_logged_records,
    read_gold,
    read_table,
    read_tables,
)

PROCESSING_SUMMARY = "processing_summary"


def run_filings(
    filings: DataFrame,
    model: Model | DataFrame,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    keep_defaults: bool = True,
    limits: CallLimits = CallLimits(),
) -> Version:
    """Run the full pipeline and publish the gold tables, quarantine, snapshots, report, JSON export and summary.

    `model` is either a model to call or a message log from earlier calls. If `filings` has no `content` column, the
    content is read from the file paths. An interrupted run publishes only the model replies already paid for, and
    rerunning it completes the remaining work.
    """
    store, run_time = TableStore(filings.sparkSession, output_dir), normalize_run_time(
        run_time
    )
    if isinstance(model, DataFrame):
        records = materialize(extract_records(filings, model))
    else:
        records = materialize(
            parse_replies(collect_replies(store, filings, model, limits=limits))
        )

    with store.transaction() as txn:

        def refresh_gold_and_report() -> None:
            gold.refresh_gold(txn, records, run_time, ["file_name"], keep_defaults)
            replace_report(txn, gold.read_stored_gold(txn))

        steps = [
            refresh_gold_and_report,
            partial(add_snapshots, txn, accepted(records, keep_defaults), run_time),
            partial(replace_results_json, txn, records),
            partial(
                txn.replace,
                PROCESSING_SUMMARY,
                record_steps.processing_summary(records),
            ),
        ]
        run_concurrently(store.spark, steps)
    return txn


def run_html_filings(
    html_filings: DataFrame,
    concept_map: DataFrame,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    balanced: bool = False,
) -> Version:
    """Publish the gold tables and quarantine from the filings' inline XBRL tags, without calling a model.

    `run_time` defaults to the latest filing's arrival time so that reruns are idempotent.
    If `balanced` is true, facts that satisfy the balance sheet identity are used where available.
    """
    run_time = run_time or _get_latest_arrival_time(html_filings)
    records = materialize(records_from_html(html_filings, concept_map, balanced))
    with TableStore(html_filings.sparkSession, output_dir).transaction() as txn:
        gold.refresh_gold(txn, records, run_time, ["file_name"])
    return txn


def run_narratives(
    texts: DataFrame,
    labelled_passages: DataFrame,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> Version:
    """Learn metric phrases from labelled passages, extract records from narrative text and publish the gold tables."""
    records = record_steps.validate_headers(
        extract_narrative_records(texts, learn_metric_phrases(labelled_passages))
    )
    with TableStore(texts.sparkSession, output_dir).transaction() as txn:
        gold.refresh_gold(
            txn, materialize(records), normalize_run_time(run_time), ["file_name"]
        )
    return txn


def _union_loaded_and_quarantined(version: Version) -> DataFrame:
    loaded_df = gold.read_stored_filings(version).select(
        "file_name", lit(True).alias("accepted"), *FIELDS
    )
    return loaded_df.union(
        version.read(gold.QUARANTINE_TABLE).select("file_name", lit(False), *FIELDS)
    )


def _get_latest_arrival_time(html_filings: DataFrame) -> datetime:
    epoch_seconds = html_filings.agg(unix_seconds(F.max("received_at"))).first()[0]
    return datetime.fromtimestamp(epoch_seconds or 0, UTC)


def filings_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the full pipeline on the raw filings and return the report. Replays the message log if `model` is None."""
    filings = read_table(spark, data_dir, "raw_filings")
    model_or_log = model or read_table(spark, data_dir, "model_messages")
    return read_report(run_filings(filings, model_or_log, output_dir, run_time))


def pdfs_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw file content with the offline model for labelled PDFs. Needs no message log."""
    return filings_to_report(spark, data_dir, output_dir, read_labelled_amounts)


def html_to_gold_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the HTML filings without a model and return both loaded and quarantined records."""
    tables = read_tables(spark, data_dir, "html_filings", "concept_map")
    return _union_loaded_and_quarantined(run_html_filings(*tables, output_dir))


def narrative_to_gold_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load filings from free-form narrative text and return both loaded and quarantined records."""
    tables = read_tables(spark, data_dir, "reworded_texts", "labelled_passages")
    return _union_loaded_and_quarantined(run_narratives(*tables, output_dir))


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish invalid records to the quarantine table and return the validation result for each filing."""
    validation_results = materialize(
        read_logged_records(spark, data_dir).select("file_name", "reason", "reply")
    )
    TableStore(spark, output_dir).publish(
        gold.QUARANTINE_TABLE, rejected(validation_results)
    )
    return validation_results.select(
        "file_name", isnull("reason").alias("accepted"), "reason"
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs a full refresh assigns to accepted filings: sequential from 1, ordered by `first_filing_id`."""
    return assign_ids(
        materialize(
            accepted(read_logged_records(spark, data_dir)).select(
                "file_name", "first_filing_id"
            )
        )
    )


def refresh_gold_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the four gold tables with this run's accepted records and return them joined."""
    with TableStore(spark, output_dir).transaction() as txn:
        gold.refresh_gold(
            txn,
            materialize(read_logged_records(spark, data_dir)),
            normalize_run_time(run_time),
        )
    return gold.read_stored_filings(txn)


def bucket_gold_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the existing gold tables bucketed by document ID so downstream jobs can join them without a shuffle.

    Returns each document with its nine metrics, joined from the bucketed tables.
    """
    with TableStore(spark, output_dir).transaction() as txn:
        gold.overwrite_gold(txn, read_gold(spark, data_dir), buckets)
        invalidate_derived_outputs(txn)
    return joined_statements(gold.read_stored_gold(txn))


def upsert_gold_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert this run's records by company and fiscal year, and return every document with its change type.

    If the output directory has no gold tables, it is first seeded with a copy of those in `data_dir`.
    """
    with TableStore(spark, output_dir).transaction() as txn:
        if DOCUMENTS_TABLE not in txn:
            gold.overwrite_gold(txn, read_gold(spark, data_dir))
        gold.merge_gold(
            txn,
            materialize(read_logged_records(spark, data_dir)),
            normalize_run_time(run_time),
        )
    return get_merged_documents(
        gold.read_stored_gold(txn), txn.read(gold.MERGE_PLAN_TABLE)
    )


def write_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append this run's accepted records to the statement snapshots and return the snapshots from all runs."""
    with TableStore(spark, output_dir).transaction() as txn:
        add_snapshots(
            txn,
            materialize(accepted(read_logged_records(spark, data_dir))),
            normalize_run_time(run_time),
        )
    return read_all_snapshots(txn)


def write_results_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all records, including invalid ones, as nested JSON for inspection and return the export."""
    with TableStore(spark, output_dir).transaction() as txn:
        replace_results_json(txn, read_logged_records(spark, data_dir))
    return txn.read(RESULTS_JSON_TABLE)


def processing_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit table with each file's extraction status and failure reason, if any."""
    summary = record_steps.processing_summary(read_logged_records(spark, data_dir))
    return TableStore(spark, output_dir).publish(PROCESSING_SUMMARY, summary)
