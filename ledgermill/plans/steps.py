"""Intermediate steps of the larger jobs, for tracing the lineage of a stored or reported value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions import numbers
from ledgermill.functions.text import attribute_or_default, strip_text
from ledgermill.operators import analyses, facts, filings, records
from ledgermill.schemas import BALANCE, FIELDS, INCOME, NUMERIC_TAG, TEXT_TAG
from ledgermill.sources.tables import read_logged_records, read_gold, read_table


def latest_per_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest input entry for each file name."""
    return filings.get_latest_per_file_name(
        read_table(spark, data_dir, "raw_filings"), "path"
    )


def latest_assistant_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model reply for each input entry that has one."""
    return records.get_latest_assistant_replies(
        read_table(spark, data_dir, "model_messages")
    ).drop("answered")


def default_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that fall back to the default record, with their extraction status."""
    failed_df = read_logged_records(spark, data_dir).filter(
        col("extraction_status") != records.OK
    )
    return failed_df.select("file_name", "extraction_status", *FIELDS)


def _extract_html_facts(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    return facts.extract_facts(read_table(spark, data_dir, "html_filings"), [tag])


def numeric_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain numeric facts tagged in the HTML filings."""
    return _extract_html_facts(spark, data_dir, NUMERIC_TAG).drop("value_text")


def text_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text facts tagged in the HTML filings."""
    return _extract_html_facts(spark, data_dir, TEXT_TAG).drop(
        "value_num", "scale", "sign"
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsing stage of each numeric element, from display text to parsed value or rejection."""
    text = col("text")
    numeric_df = read_table(spark, data_dir, "tagged_elements").filter(
        col("tag") == NUMERIC_TAG
    )
    distinct_df = numeric_df.select(
        "file_name", "position", attribute_or_default(col("name")).alias("name"), text
    ).distinct()
    return distinct_df.withColumns(
        {
            "stripped": strip_text(text),
            "without_commas": numbers.clean_number_text(text),
            "is_plain_number": numbers.is_plain_number(numbers.clean_number_text(text)),
            "value_num": numbers.parse_number(text),
        }
    )


def join_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income statements used by the analyses, joined to their documents."""
    return analyses.join_statement_documents(read_gold(spark, data_dir), INCOME)


def join_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance sheets used by the analyses, joined to their documents."""
    return analyses.join_statement_documents(read_gold(spark, data_dir), BALANCE)


def join_income_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined income and cash flow rows that feed the cash flow trend and the summary statistics."""
    return analyses.join_income_cash(read_gold(spark, data_dir))


def lag_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue with the lagged value used to compute its growth."""
    return analyses.lag_metrics(read_gold(spark, data_dir), INCOME, ["revenue"])


def lag_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance sheet with the lagged assets and liabilities used to compute its changes."""
    return analyses.lag_metrics(
        read_gold(spark, data_dir), BALANCE, ["total_assets", "total_liabilities"]
    )
