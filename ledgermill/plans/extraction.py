"""Model extraction jobs: input listing, request building, inference, reply parsing and quality checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from ledgermill.models import (
    Model,
    PassageModel,
    quote_labelled_fields,
    read_labelled_amounts,
    read_stated_amounts,
)
from ledgermill.operators import (
    facts,
    filings,
    inference,
    model_checks,
    passages,
    records,
    repairs,
)
from ledgermill.operators.excerpts import WindowSearch
from ledgermill.schemas import FIELDS, SECTIONS
from ledgermill.sinks.replies import (
    CallLimits,
    collect_passage_replies,
    collect_replies,
)
from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_logged_records, read_table, read_tables


def parse_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check file names against company-YYYYMMDD.pdf and parse the company and date from those that match."""
    return filings.parse_file_names(read_table(spark, data_dir, "raw_filings"))


def superseded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that will not be loaded because a later file has the same name."""
    return filings.superseded_filings(read_table(spark, data_dir, "raw_filings"))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model request for each filing."""
    return inference.build_requests(read_table(spark, data_dir, "raw_filings"))


def select_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten lines of each filing text that mention the nine metrics most often."""
    return passages.select_passages(read_table(spark, data_dir, "filing_texts"))


def fit_request_to_budget(
    spark: SparkSession, data_dir: str, windows: WindowSearch = WindowSearch()
) -> DataFrame:
    """Select the few excerpts of each filing text that cover the most metrics, even if it has no line breaks."""
    return windows.fit(read_table(spark, data_dir, "filing_texts"))


def model_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = quote_labelled_fields,
) -> DataFrame:
    """Call `model` once per filing, persist the calls and return the twelve fields of each reply as strings."""
    replies_df = collect_replies(
        TableStore(spark, output_dir), read_table(spark, data_dir, "raw_filings"), model
    )
    reply_schema = ", ".join(
        f"{section} struct<{', '.join(f'{field}: string' for field in fields)}>"
        for section, fields in SECTIONS.items()
    )
    return replies_df.withColumn("record", from_json("reply", reply_schema)).select(
        "file_name",
        when(col("answered"), "replied").otherwise("failed").alias("call_status"),
        *[f"record.{section}.*" for section in SECTIONS],
    )


def extract_from_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: PassageModel = read_stated_amounts,
    search: Callable[[DataFrame], DataFrame] = passages.select_passages,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Extract records from filing texts of any length by sending `model` only the cover and retrieved passages.

    `search` maps texts to rows of `file_name`, `line_no` and `passage`. It can be keyword search, semantic search
    (`learning.semantic_search.search_passages`) or a `WindowSearch`, which caps the request size, including the
    cover. Failed calls and null or empty texts produce the default record.
    """
    texts_df = read_table(spark, data_dir, "filing_texts")
    cover_texts_df = (
        search.openings(texts_df) if isinstance(search, WindowSearch) else texts_df
    )
    requests_df = inference.build_passage_requests(cover_texts_df, search(texts_df))
    replies_df = collect_passage_replies(
        TableStore(spark, output_dir), requests_df, model, limits
    )
    calls_df = texts_df.select("file_name").join(replies_df, "file_name", "left")
    calls_df = calls_df.selectExpr(
        "file_name",
        "CASE WHEN answered THEN 'replied' WHEN NOT answered THEN 'failed' ELSE 'not_sent' END AS call_status",
        "zeroifnull(array_size(line_numbers)) AS lines_sent",
        "reply",
        "answered",
    )
    return records.parse_replies(calls_df).select(
        "file_name", "call_status", "lines_sent", *FIELDS
    )


def extract_within_budget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: PassageModel = read_stated_amounts,
) -> DataFrame:
    """Run `extract_from_passages` with at most 2,000 characters per filing text, regardless of line length."""
    return extract_from_passages(spark, data_dir, output_dir, model, WindowSearch())


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = read_labelled_amounts,
) -> DataFrame:
    """Resume an interrupted extraction, calling `model` only for filings with no reply in the log or the store."""
    filings_df, messages_df = read_tables(
        spark, data_dir, "raw_filings", "model_messages"
    )
    replies_df = collect_replies(
        TableStore(spark, output_dir), filings_df, model, messages_df
    )
    return replies_df.select("file_name", "filing_id", "action", "reply")


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve fields from each filing's latest reply, or the default record if it has no valid JSON reply."""
    return read_logged_records(spark, data_dir).select(
        "file_name", "filing_id", "extraction_status", *FIELDS
    )


def recover_wrapped_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records that fell back to the default only because the model wrapped its JSON in other text."""
    return repairs.recover_wrapped_replies(
        *read_tables(spark, data_dir, "raw_filings", "model_messages")
    )


def fill_gaps_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged current-year values for the metrics that the model left null."""
    fact_tables = read_tables(
        spark, data_dir, "tagged_elements", "fact_contexts", "concept_map"
    )
    return repairs.fill_gaps_from_facts(
        read_logged_records(spark, data_dir), facts.current_period_metrics(*fact_tables)
    )


def reconcile_replies_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the accuracy of each extracted value against tagged facts, for filings that have them."""
    fact_records_df = facts.records_from_facts(
        *read_tables(spark, data_dir, "tagged_elements", "concept_map")
    )
    return model_checks.reconcile_with_facts(
        read_logged_records(spark, data_dir), fact_records_df
    )


def ground_metrics_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evidence for each extracted value in the filing text. Values without evidence may be hallucinated."""
    texts_df = read_table(spark, data_dir, "filing_texts")
    return model_checks.ground_metrics_in_text(
        read_logged_records(spark, data_dir), texts_df
    )


def reply_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys found in model replies against the requested schema."""
    return model_checks.reply_key_census(read_table(spark, data_dir, "model_messages"))


def model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily model request counts and response latency."""
    return model_checks.model_latency(read_table(spark, data_dir, "model_messages"))
