"""Parse model replies into validated twelve-field records, and convert records to table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.functions.replies import NULL_HEADER, first_block_text, parse_reply
from ledgermill.functions.times import created_at
from ledgermill.operators.filings import get_latest_per_file_name
from ledgermill.operators.ordering import with_row_number
from ledgermill.schemas import (
    DEFAULT_RECORD,
    HEADER_FIELDS,
    SECTIONS,
    STATEMENTS,
    GoldTables,
    StatementSpec,
)

# Values of `extraction_status`.
OK = "ok"
UNPARSABLE = "unparsable"
NO_REPLY = "no_reply"


def get_assistant_replies(messages: DataFrame) -> DataFrame:
    """Return all assistant messages, with the text of the first content block as `reply`."""
    return messages.filter(col("role") == "assistant").withColumn(
        "reply", first_block_text(col("content"))
    )


def get_latest_assistant_replies(messages: DataFrame) -> DataFrame:
    """Return the `message_id` and `reply` of each filing's latest assistant message, even if the reply is invalid."""
    latest_reply = F.max(struct("turn", "message_id", "reply")).alias("newest")
    return (
        get_assistant_replies(messages)
        .groupBy("filing_id")
        .agg(latest_reply)
        .select(
            "filing_id",
            "newest.message_id",
            "newest.reply",
            lit(True).alias("answered"),
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the twelve fields, the `extraction_status` and a rejection `reason`, which is null for valid records.

    Falls back to the default record if the filing was not `answered` or its `reply` is not JSON. That record is
    valid, so only the status distinguishes it from a real one. The `reply` is retained only for rejected records.
    """
    parsed_df = replies.withColumn(
        "parsed", prevent_filter_pushdown(parse_reply(col("reply")))
    ).select("*", "parsed.*")
    return parsed_df.selectExpr(
        *[name for name in replies.columns if name not in ("reply", "answered")],
        f"CASE WHEN is_json THEN '{OK}' WHEN answered THEN '{UNPARSABLE}' ELSE '{NO_REPLY}' END AS extraction_status",
        *[
            f"if(is_json, {field}, {default!r}) AS {field}"
            for field, default in DEFAULT_RECORD.items()
        ],
        "reason",
        "if(reason IS NULL, NULL, reply) AS reply",
    )


def extract_records(filings: DataFrame, messages: DataFrame) -> DataFrame:
    """Extract one record per file name, from the latest reply to the latest filing with that name."""
    return parse_replies(
        get_latest_per_file_name(filings).join(
            get_latest_assistant_replies(messages), "filing_id", "left"
        )
    )


def validate_headers(records: DataFrame) -> DataFrame:
    """Add a rejection `reason` to records extracted without a model, set when any header field is null."""
    return records.withColumn(
        "reason", when(concat(*HEADER_FIELDS).isNull(), NULL_HEADER)
    )


def accepted(records: DataFrame, keep_defaults: bool = True) -> DataFrame:
    """Return the records that passed validation. If `keep_defaults` is false, also exclude failed extractions."""
    valid_df = records.filter(col("reason").isNull())
    return (
        valid_df if keep_defaults else valid_df.filter(col("extraction_status") == OK)
    )


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull())


def processing_summary(records: DataFrame) -> DataFrame:
    """Return one audit row per file. Default records are stored but do not count as successes."""
    succeeded = (col("extraction_status") == OK) & col("reason").isNull()
    columns = ("file_name", "entries", "fiscal_year", "extraction_status", "reason")
    return records.select(*columns, succeeded.alias("succeeded"))


def assign_ids(
    records: DataFrame,
    load_order: Sequence[str] = ("first_filing_id",),
    first_id: int = 1,
) -> DataFrame:
    """Add a consecutive `document_id` in load order, so that ids are deterministic across reruns."""
    return with_row_number(records, load_order, "document_id", first_id)


def build_documents_table(records_with_ids: DataFrame, run_time: datetime) -> DataFrame:
    return records_with_ids.select(
        col("document_id").alias("id"), *HEADER_FIELDS, created_at(run_time)
    )


def build_statement_table(
    records_with_ids: DataFrame, statement: StatementSpec, run_time: datetime
) -> DataFrame:
    """Build one statement row per record. Rows are one-to-one with documents, so they reuse the document id."""
    return records_with_ids.select(
        col("document_id").alias("id"),
        "document_id",
        *statement.metrics,
        created_at(run_time),
    )


def build_gold_tables(records_with_ids: DataFrame, run_time: datetime) -> GoldTables:
    """Build the four gold tables from records with assigned ids."""
    statement_dfs = (
        build_statement_table(records_with_ids, statement, run_time)
        for statement in STATEMENTS
    )
    return GoldTables(build_documents_table(records_with_ids, run_time), *statement_dfs)


def flatten_statement(records: DataFrame, statement: StatementSpec) -> DataFrame:
    """Select one statement from each record as a denormalized row, without ids."""
    return records.select(
        col("company_name").alias("company"), "fiscal_year", *statement.metrics
    )


def nest_records(records: DataFrame) -> DataFrame:
    """Return each record's file name, with its fields nested into the four section structs."""
    return records.select(
        "file_name",
        *[struct(*fields).alias(section) for section, fields in SECTIONS.items()],
    )
