"""Trend analyses over cleaned company-years: the latest loaded filing per known company and four-digit year."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import trends
from ledgermill.sources.tables import read_gold


def company_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard profitability, leverage and cash ratios for each company-year."""
    return trends.company_ratios(read_gold(spark, data_dir))


def consecutive_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for every metric, using consecutive fiscal years only."""
    return trends.consecutive_year_growth(read_gold(spark, data_dir))


def long_run_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's revenue CAGR and longest growth streak over its full history."""
    return trends.long_run_growth(read_gold(spark, data_dir))


def trailing_three_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue and net margin over a rolling window of three fiscal years."""
    return trends.trailing_years(read_gold(spark, data_dir), span=3)


def top_companies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten companies by revenue, with their share of total revenue."""
    return trends.top_companies_by_year(read_gold(spark, data_dir))


def margin_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each company's net margin within its fiscal year."""
    return trends.margin_peer_ranks(read_gold(spark, data_dir))


def cash_flow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-year transition probabilities between cash flow sign patterns."""
    return trends.cash_flow_transitions(read_gold(spark, data_dir))
