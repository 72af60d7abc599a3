"""Extract a filing's record from its prose using phrases learned from labelled passages, without a hosted model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    regexp_substr,
    translate,
)

from ledgermill.functions.numbers import DOLLAR_AMOUNT_PATTERN, is_finite
from ledgermill.functions.text import lines
from ledgermill.learning.wording import label_passages
from ledgermill.operators.skew import estimate_task_count, repartition_small_scan
from ledgermill.schemas import DEFAULT_HEADERS, METRICS


def _extract_first_amount(passage: Column) -> Column:
    return translate(
        regexp_substr(passage, lit(DOLLAR_AMOUNT_PATTERN)), "($,", "-"
    ).cast("double")


def extract_narrative_records(texts: DataFrame, metric_phrases: DataFrame) -> DataFrame:
    """Extract a twelve-field record from the prose of each text, ignoring table rows (lines that contain a tab).

    The company name is the first line, and the year is the first four digits after "fiscal ". Each metric comes from
    its highest-confidence line, with ties going to the earliest. The line's first amount is used, since comparatives
    follow the current-year figure. Missing fields are null, and a null or empty text has no lines.
    """
    prose_lines = F.filter(
        lines(nullif("text", lit(""))), lambda line: ~line.contains("\t")
    )
    headers = texts.select(
        "file_name",
        get(prose_lines, 0).alias("company_name"),
        regexp_substr(
            array_join(prose_lines, "\n"), lit("(?i)(?<=fiscal )[0-9]{4}")
        ).alias("fiscal_year"),
        lit(DEFAULT_HEADERS["document_type"]).alias("document_type"),
    )
    passages = repartition_small_scan(texts, "file_name").select(
        "file_name", posexplode(prose_lines).alias("line_no", "passage")
    )
    labelled = label_passages(passages, metric_phrases).withColumn(
        "amount", _extract_first_amount(col("passage"))
    )
    num_partitions = estimate_task_count(texts.select("file_name", "text"))
    metric_values = (
        labelled.filter(is_finite(col("amount")))
        .repartition(num_partitions, "file_name")
        .groupBy("file_name")
        .agg(
            *(
                expr(
                    f"max_by(amount, (confidence, -line_no)) FILTER (WHERE metric = '{name}') {name}"
                )
                for name in METRICS
            )
        )
    )
    return headers.repartition(num_partitions, "file_name").join(
        metric_values, "file_name", "left"
    )
