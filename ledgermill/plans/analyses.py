"""Standard analysis, report and export jobs over the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import analyses, sketches
from ledgermill.operators.analyses import order_by_fiscal_year
from ledgermill.schemas import DOCUMENTS_TABLE
from ledgermill.sinks.exports import (
    overwrite_export,
    replace_report,
    read_export,
    read_report,
)
from ledgermill.sinks.growth import update_growth
from ledgermill.sinks.store import TableStore
from ledgermill.sources.tables import read_gold, read_table


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's percentage change in revenue from the company's previous filing."""
    return order_by_fiscal_year(analyses.revenue_growth(read_gold(spark, data_dir)))


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing's net income as a percentage of revenue."""
    return order_by_fiscal_year(analyses.net_margin(read_gold(spark, data_dir)))


def assets_liabilities_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in assets and liabilities from the company's previous filing."""
    return order_by_fiscal_year(
        analyses.assets_liabilities_change(read_gold(spark, data_dir))
    )


def operating_cash_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's operating cash flow as an amount and as a percentage of revenue."""
    return order_by_fiscal_year(
        analyses.operating_cash_flow_trend(read_gold(spark, data_dir))
    )


def liquidity_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage by which each filing's assets exceed its liabilities."""
    return order_by_fiscal_year(
        analyses.liquidity_indicator(read_gold(spark, data_dir))
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue, net income and operating cash flow across filings, in billions."""
    return analyses.summary_statistics(read_gold(spark, data_dir))


def summary_by_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary averages by fiscal year and document type, with yearly and overall rollups."""
    return analyses.summary_by_year_and_type(read_gold(spark, data_dir))


def companies_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company with its filing count and fiscal year range."""
    return analyses.companies_overview(read_table(spark, data_dir, DOCUMENTS_TABLE))


def changes_in_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes between consecutive filings without partitioning by company, for single-issuer tables."""
    return analyses.changes_in_single_series(read_gold(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate net margin percentiles per year, as benchmarks that are robust to outliers."""
    return sketches.approx_margin_quantiles(read_gold(spark, data_dir))


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six standard analyses as one text report and return the reported values."""
    with TableStore(spark, output_dir).transaction() as txn:
        replace_report(txn, read_gold(spark, data_dir))
    return read_report(txn)


def update_revenue_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the published growth table for new or changed filings and return the changes."""
    return update_growth(TableStore(spark, output_dir), read_gold(spark, data_dir))


def export_joined_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every document with its nine metrics, partitioned by fiscal year, and return the exported rows."""
    with TableStore(spark, output_dir).transaction() as txn:
        overwrite_export(txn, read_gold(spark, data_dir))
    return read_export(txn)
