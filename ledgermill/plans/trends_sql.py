"""DuckDB SQL equivalents of the queries in `plans.trends`."""

from ledgermill.plans.common_sql import COMPANY_YEARS_CTE, METRIC_LIST, format_each
from ledgermill.schemas import CASH

COMPANY_RATIOS = f"""
WITH {COMPANY_YEARS_CTE}
SELECT company_name, fiscal_year, document_id,
  operating_income / nullif(revenue, 0) * 100 AS operating_margin_percent,
  net_income / nullif(total_assets, 0) * 100 AS return_on_assets_percent,
  net_income / nullif(total_equity, 0) * 100 AS return_on_equity_percent,
  total_liabilities / nullif(total_equity, 0) * 100 AS liabilities_to_equity_percent,
  operating_cash_flow + investing_cash_flow AS cash_after_investing
FROM company_years"""

CONSECUTIVE_YEAR_GROWTH = f"""
WITH {COMPANY_YEARS_CTE}, figures AS (UNPIVOT company_years ON {METRIC_LIST} INTO NAME metric VALUE value)
SELECT a.company_name, a.fiscal_year, a.metric, a.value, b.value AS prior_value,
  (a.value - b.value) / nullif(abs(b.value), 0) * 100 AS growth_percent
FROM figures a JOIN figures b ON a.company_name = b.company_name AND a.metric = b.metric AND a.year = b.year + 1"""

LONG_RUN_GROWTH = f"""
WITH {COMPANY_YEARS_CTE}, used AS (SELECT * FROM company_years WHERE revenue > 0),
rising AS (
  SELECT a.company_name, a.year - row_number() OVER (PARTITION BY a.company_name ORDER BY a.year) AS run
  FROM used a JOIN used b ON a.company_name = b.company_name AND a.year = b.year + 1 AND a.revenue > b.revenue
),
runs AS (SELECT company_name, count(*) AS length FROM rising GROUP BY company_name, run)
SELECT company_name, count(*) AS years, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
  (pow(arg_max(revenue, year) / arg_min(revenue, year), 1 / (max(year) - min(year))) - 1) * 100 AS cagr_percent,
  (SELECT coalesce(max(length), 0) FROM runs WHERE runs.company_name = used.company_name) AS longest_streak
FROM used GROUP BY company_name HAVING count(*) >= 2"""

TRAILING_THREE_YEARS = f"""
WITH {COMPANY_YEARS_CTE}, complete AS (SELECT * FROM company_years WHERE revenue IS NOT NULL AND net_income IS NOT NULL)
SELECT a.company_name, a.fiscal_year, count(b.year) AS years, avg(b.revenue) AS avg_revenue,
  sum(b.net_income) / nullif(sum(b.revenue), 0) * 100 AS net_margin_percent
FROM company_years a LEFT JOIN complete b ON a.company_name = b.company_name AND a.year - b.year BETWEEN 0 AND 2
GROUP BY a.company_name, a.fiscal_year"""

TOP_COMPANIES_BY_YEAR = f"""
WITH {COMPANY_YEARS_CTE}
SELECT company_name, fiscal_year, rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS revenue_rank, revenue,
  revenue / sum(revenue) OVER (PARTITION BY year) * 100 AS share_percent
FROM company_years WHERE revenue > 0 QUALIFY revenue_rank <= 10"""

MARGIN_PEER_RANKS = f"""
WITH {COMPANY_YEARS_CTE},
margins AS (SELECT *, net_income / revenue * 100 AS margin FROM company_years WHERE revenue > 0 AND margin IS NOT NULL)
SELECT company_name, fiscal_year, margin AS net_margin_percent, count(*) OVER (PARTITION BY year) AS peers,
  percent_rank() OVER (PARTITION BY year ORDER BY margin) AS percentile,
  median(margin) OVER (PARTITION BY year) AS median_margin_percent
FROM margins"""

CASH_FLOW_TRANSITIONS = f"""
WITH {COMPANY_YEARS_CTE},
patterns AS (
  SELECT *, {format_each("CASE {0} < 0 WHEN true THEN '-' WHEN false THEN '+' END", CASH.metrics, " || ")} AS pattern
  FROM company_years WHERE pattern IS NOT NULL
)
SELECT a.pattern AS from_pattern, b.pattern AS to_pattern, count(*) AS transitions,
  count(DISTINCT a.company_name) AS companies, count(*) / sum(count(*)) OVER (PARTITION BY a.pattern) AS share
FROM patterns a JOIN patterns b ON a.company_name = b.company_name AND b.year = a.year + 1
GROUP BY a.pattern, b.pattern"""
