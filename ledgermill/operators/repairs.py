"""Recover data lost in extraction without calling the model again. Results are proposals only and are not loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.functions.file_names import file_stem
from ledgermill.functions.replies import parse_embedded_record
from ledgermill.operators.filings import get_latest_per_file_name
from ledgermill.operators.records import accepted, get_latest_assistant_replies
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import FIELDS, METRICS


def recover_wrapped_replies(filings: DataFrame, messages: DataFrame) -> DataFrame:
    """Recover valid records from replies that failed JSON parsing only because of a code fence or surrounding text."""
    replies_df = get_latest_assistant_replies(messages).withColumn(
        "record", prevent_filter_pushdown(parse_embedded_record(col("reply")))
    )
    recovered_df = replies_df.filter(col("record").isNotNull()).select(
        "filing_id", "record.*"
    )
    return (
        get_latest_per_file_name(filings)
        .join(recovered_df, "filing_id")
        .select("file_name", "filing_id", *FIELDS)
    )


def fill_gaps_from_facts(records: DataFrame, tagged_metrics: DataFrame) -> DataFrame:
    """For each null metric in an accepted record, look up the `value` in the same report's `fact_file`.

    Files belong to the same report if their names differ only by extension. If several match, the last by name is used.
    """

    def unpivot_metrics(wide_df: DataFrame) -> DataFrame:
        long_df = wide_df.unpivot("file_name", list(METRICS), "metric", "value")
        return long_df.withColumn("report", file_stem(col("file_name"))).dropna(
            subset="report"
        )

    missing_df = (
        unpivot_metrics(accepted(records)).filter(isnull("value")).drop("value")
    )
    last_fact = F.max(struct(col("file_name").alias("fact_file"), "value")).alias(
        "source"
    )
    facts_df = (
        unpivot_metrics(tagged_metrics)
        .dropna(subset="value")
        .groupBy("report", "metric")
        .agg(last_fact)
    )
    return skew_join(missing_df, facts_df, ["report", "metric"]).select(
        "file_name", "metric", "source.*"
    )
