"""Data quality checks for the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import companies, quality
from ledgermill.schemas import DOCUMENTS_TABLE
from ledgermill.sources.tables import read_gold, read_table


def orphan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements with no matching document. The result is empty when referential integrity holds."""
    return quality.orphan_statements(read_gold(spark, data_dir))


def incomplete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that do not have exactly one statement of each type."""
    return quality.incomplete_documents(read_gold(spark, data_dir))


def balance_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance sheets that violate assets = liabilities + equity, indicating at least one incorrect value."""
    return quality.balance_identity_check(read_gold(spark, data_dir))


def duplicate_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years with multiple filings and flag those with conflicting revenue."""
    return quality.duplicate_company_years(read_gold(spark, data_dir))


def missing_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each company's fiscal years. Growth computed across a gap is not year-over-year."""
    return quality.missing_fiscal_years(read_table(spark, data_dir, DOCUMENTS_TABLE))


def default_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the default zeros stored for failed extractions bias each metric's mean."""
    return quality.default_record_impact(read_gold(spark, data_dir))


def unit_error_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors: values that are extreme outliers relative to the company's other years."""
    return quality.unit_error_suspects(read_gold(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 documents per fiscal year for manual review."""
    return quality.review_sample(read_table(spark, data_dir, DOCUMENTS_TABLE))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored company name to its canonical spelling."""
    return companies.company_name_variants(read_table(spark, data_dir, DOCUMENTS_TABLE))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names with an edit distance of one, which may refer to the same company."""
    return companies.similar_company_names(read_table(spark, data_dir, DOCUMENTS_TABLE))
