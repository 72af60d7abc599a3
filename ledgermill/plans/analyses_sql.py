"""DuckDB reference queries for `plans.analyses`."""

from ledgermill.operators.report import SECTIONS
from ledgermill.plans.common_sql import (
    JOINED_STATEMENTS_CTE,
    WIDE_CTE,
    format_each,
    percent_change,
    round2,
)

AVERAGED_METRICS = ("revenue", "net_income", "operating_cash_flow")
MEAN_AGGREGATES = format_each("avg({0} / 1000) AS avg_{0}_billions", AVERAGED_METRICS)
CASH_INCOME_JOIN = "cash JOIN (SELECT document_id, revenue, net_income FROM income) USING (document_id)"
ORDER_BY_FILING = "ORDER BY fiscal_year, document_id, statement_id"


def build_growth_query(
    income_table: str, series: str = "PARTITION BY company_name"
) -> str:
    return f"""
  SELECT *, {percent_change("revenue", "previous")} AS revenue_growth_percent
  FROM (SELECT *, lag(revenue) OVER ({series} {ORDER_BY_FILING}) AS previous FROM {income_table})
  WHERE previous IS NOT NULL"""


def _build_balance_changes_query(series: str = "PARTITION BY company_name") -> str:
    return f"""
  SELECT *, {percent_change("total_assets", "assets")} AS assets_change_percent,
    {percent_change("total_liabilities", "liabilities")} AS liabilities_change_percent
  FROM (
    SELECT *, lag(total_assets) OVER filings AS assets, lag(total_liabilities) OVER filings AS liabilities
    FROM balance WINDOW filings AS ({series} {ORDER_BY_FILING})
  )
  WHERE assets IS NOT NULL"""


REPORT_SECTION_CTES = f"""
section_1 AS ({build_growth_query("income")}),
section_2 AS (SELECT *, {round2("net_income / nullif(revenue, 0) * 100")} AS net_margin_percent FROM income),
section_3 AS ({_build_balance_changes_query()}),
section_4 AS (
  SELECT *, {round2("operating_cash_flow / nullif(revenue, 0) * 100")} AS ocf_to_revenue_percent FROM {CASH_INCOME_JOIN}
),
section_5 AS (
  SELECT *, {round2("(total_assets - total_liabilities) / nullif(total_liabilities, 0) * 100")}
    AS liquidity_ratio_percent
  FROM balance
),
section_6 AS (
  SELECT NULL AS company_name, NULL AS fiscal_year, {format_each(round2("avg({0} / 1000)") + " AS avg_{0}_billions", AVERAGED_METRICS)}
  FROM {CASH_INCOME_JOIN}
)"""

REPORT_VALUES = "\nUNION ALL ".join(
    f"SELECT {section_no} AS section_no, '{section.title}' AS title, company_name, fiscal_year, "
    f"'{metric}' AS metric, {metric} AS value FROM section_{section_no}"
    for section_no, section in enumerate(SECTIONS, 1)
    for metric in section.metrics
)

_WITH_SECTIONS = f"WITH {JOINED_STATEMENTS_CTE}, {REPORT_SECTION_CTES}\n"
_PER_FILING_SELECT = f"{_WITH_SECTIONS} SELECT company_name, fiscal_year"

REVENUE_GROWTH = f"{_PER_FILING_SELECT}, revenue_growth_percent FROM section_1"
NET_MARGIN = f"{_PER_FILING_SELECT}, net_margin_percent FROM section_2"
ASSETS_LIABILITIES_CHANGE = f"{_PER_FILING_SELECT}, assets_change_percent, liabilities_change_percent FROM section_3"
OPERATING_CASH_FLOW_TREND = (
    f"{_PER_FILING_SELECT}, operating_cash_flow, ocf_to_revenue_percent FROM section_4"
)
LIQUIDITY_INDICATOR = f"{_PER_FILING_SELECT}, liquidity_ratio_percent FROM section_5"
SUMMARY_STATISTICS = (
    f"{_WITH_SECTIONS} SELECT * EXCLUDE (company_name, fiscal_year) FROM section_6"
)
ANALYSIS_REPORT = _WITH_SECTIONS + REPORT_VALUES

_SUMMARY_AGGREGATES = f"count(*) AS filings, count(DISTINCT company_name) AS companies, {MEAN_AGGREGATES} FROM {CASH_INCOME_JOIN}"

SUMMARY_BY_YEAR_AND_TYPE = f"""
WITH {JOINED_STATEMENTS_CTE}
SELECT 'year_type' AS level, fiscal_year, document_type, {_SUMMARY_AGGREGATES} GROUP BY fiscal_year, document_type
UNION ALL SELECT 'year', fiscal_year, NULL, {_SUMMARY_AGGREGATES} GROUP BY fiscal_year
UNION ALL SELECT 'all', NULL, NULL, {_SUMMARY_AGGREGATES} HAVING count(*) > 0"""

COMPANIES_OVERVIEW = """
SELECT company_name, count(*) AS filings, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM gold_documents GROUP BY company_name"""

CHANGES_IN_SINGLE_SERIES = f"""
WITH {JOINED_STATEMENTS_CTE}, revenues AS ({build_growth_query("income", series="")}), balances AS ({_build_balance_changes_query(series="")})
SELECT 'revenue' AS metric, statement_id, company_name, fiscal_year, revenue_growth_percent AS change_percent
FROM revenues
UNION ALL SELECT 'total_assets', statement_id, company_name, fiscal_year, assets_change_percent FROM balances
UNION ALL SELECT 'total_liabilities', statement_id, company_name, fiscal_year, liabilities_change_percent
FROM balances"""

EXPORT_JOINED_STATEMENTS = f"WITH {WIDE_CTE} SELECT * FROM wide"
