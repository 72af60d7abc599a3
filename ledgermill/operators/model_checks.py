"""Accuracy and latency checks for the extraction model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    unix_micros,
    when,
    zeroifnull,
)

from ledgermill.functions.file_names import file_stem
from ledgermill.functions.numbers import is_close, remove_commas
from ledgermill.functions.replies import extract_reply_keys
from ledgermill.functions.times import utc_day
from ledgermill.operators.ordering import value_at_rank, compute_value_ranks
from ledgermill.operators.passages import split_passages
from ledgermill.operators.records import OK, get_assistant_replies
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import METRICS, SECTIONS
from ledgermill.scratch import materialize

# Matches a number in free text, with optional thousands separators and decimals. Excludes signs and parentheses.
NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"


def _filter_successful_extractions(records: DataFrame) -> DataFrame:
    return records.filter(col("extraction_status") == OK)


def reconcile_with_facts(
    model_records: DataFrame, fact_records: DataFrame
) -> DataFrame:
    """Compare each extracted metric with the same report's tagged fact: missing, match, sign, unit or different."""

    def select_with_prefix(records: DataFrame, prefix: str) -> DataFrame:
        report = file_stem(col("file_name"))
        return records.select(report, "file_name", array(*METRICS)).toDF(
            "report", f"{prefix}_file", f"{prefix}_value"
        )

    model_value = col("model_value")
    fact_value = col("fact_value")
    outcome = (
        when(model_value.isNull() | fact_value.isNull(), "missing")
        .when(is_close(model_value, fact_value), "match")
        .when(is_close(-model_value, fact_value), "sign")
        .when(
            is_close(model_value * 1000, fact_value)
            | is_close(model_value, fact_value * 1000),
            "unit",
        )
        .otherwise("different")
    )
    return (
        skew_join(
            select_with_prefix(_filter_successful_extractions(model_records), "model"),
            select_with_prefix(fact_records, "fact"),
            ["report"],
        )
        .withColumn("metric", lit(list(METRICS)))
        .select(
            "model_file",
            "fact_file",
            inline(arrays_zip("metric", "model_value", "fact_value")),
        )
        .withColumn("outcome", outcome)
    )


def ground_metrics_in_text(records: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the mentions of each extracted value in its filing's text, ignoring sign, and find the first such line.

    Texts are scanned once and reduced to their numbers map-side, so the full text is never shuffled.
    """
    numbers = regexp_extract_all("passage", lit(NUMBER_PATTERN), 0)
    mentions_df = materialize(
        split_passages(texts)
        .withColumn("number", explode_outer(numbers))
        .groupBy(
            "file_name", remove_commas(col("number")).cast("double").alias("magnitude")
        )
        .agg(count("*").alias("mentions"), F.min("line_no").alias("first_line"))
    )
    metrics_df = (
        _filter_successful_extractions(records)
        .join(mentions_df.select("file_name").distinct(), "file_name")
        .unpivot("file_name", list(METRICS), "metric", "value")
        .filter(col("value").isNotNull())
        .withColumn("magnitude", F.abs("value"))
    )
    return metrics_df.join(mentions_df, ["file_name", "magnitude"], "left").select(
        "file_name",
        "metric",
        "value",
        zeroifnull("mentions").alias("mentions"),
        "first_line",
        col("first_line").isNotNull().alias("grounded"),
    )


def reply_key_census(messages: DataFrame) -> DataFrame:
    """Count replies per key and JSON type, and flag whether the record schema expects that key."""
    replies_df = (
        get_assistant_replies(messages).select("message_id", "reply").distinct()
    )
    keys_df = replies_df.select(inline(extract_reply_keys(col("reply"))))
    section, field = col("section"), col("field")
    schema_matches = [
        (section == name) & (field.isNull() | field.isin(*fields))
        for name, fields in SECTIONS.items()
    ]
    key_counts_df = keys_df.groupBy("section", "field", "json_type").agg(
        count("*").alias("messages")
    )
    return key_counts_df.withColumn("expected", greatest(*schema_matches))


def model_latency(messages: DataFrame) -> DataFrame:
    """Return sent and answered request counts per UTC day, with exact percentiles of seconds to first response."""
    role = col("role")
    created_at = col("created_at")
    sent_at = col("sent_at")
    first_prompts_df = (
        messages.filter(role == "user")
        .groupBy("filing_id")
        .agg(F.min(created_at).alias("sent_at"))
    )
    latency = when(
        (role == "assistant") & (created_at >= sent_at),
        (unix_micros(created_at) - unix_micros(sent_at)) / 1e6,
    )
    requests_df = (
        skew_join(messages, first_prompts_df, ["filing_id"])
        .groupBy("filing_id", utc_day(sent_at).alias("request_day"))
        .agg(F.min(latency).alias("seconds"))
        .withColumn("is_answered", col("seconds").isNotNull())
    )
    total = col("total")
    by_day = compute_value_ranks(
        requests_df, ["request_day", "is_answered"], "seconds"
    ).groupBy("request_day")
    return by_day.agg(
        F.sum("tied").alias("requests"),
        F.sum(when(col("is_answered"), col("tied")).otherwise(0)).alias("answered"),
        value_at_rank("seconds", ceil(total / 2)).alias("p50_seconds"),
        value_at_rank("seconds", ceil(total * 19 / 20)).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
