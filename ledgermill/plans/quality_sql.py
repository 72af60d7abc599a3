"""DuckDB SQL equivalents of the jobs in `plans.quality`, except name variants (DuckDB lacks NFKC normalization)."""

from ledgermill.plans.common_sql import (
    COMPANY_YEARS_CTE,
    JOINED_STATEMENTS_CTE,
    format_each,
    finite_or_null,
)
from ledgermill.schemas import STATEMENTS

ORPHAN_STATEMENTS = format_each(
    """
SELECT '{0}' AS table_name, id AS statement_id, document_id
FROM {0} WHERE document_id NOT IN (SELECT id FROM gold_documents)""",
    [statement.table for statement in STATEMENTS],
    " UNION ALL",
)

INCOMPLETE_DOCUMENTS = """
SELECT * FROM (
  SELECT id AS document_id, company_name, fiscal_year,
    (SELECT count(*) FROM income_statements s WHERE s.document_id = d.id) AS income_rows,
    (SELECT count(*) FROM balance_sheets s WHERE s.document_id = d.id) AS balance_rows,
    (SELECT count(*) FROM cash_flows s WHERE s.document_id = d.id) AS cash_rows
  FROM gold_documents d
)
WHERE income_rows <> 1 OR balance_rows <> 1 OR cash_rows <> 1"""

BALANCE_IDENTITY_CHECK = f"""
WITH {JOINED_STATEMENTS_CTE}
SELECT statement_id, company_name, fiscal_year, total_assets,
  total_assets - total_liabilities - total_equity AS difference
FROM balance WHERE abs(difference) > 0.001 AND abs(difference) > 0.005 * abs(total_assets)"""

DUPLICATE_COMPANY_YEARS = f"""
SELECT company_name, fiscal_year, count(DISTINCT id) AS filings, max(id) AS latest_document_id,
  count(DISTINCT revenue) AS distinct_revenues, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
  distinct_revenues > 1 AS conflicting
FROM gold_documents
LEFT JOIN (SELECT document_id, {finite_or_null("revenue")} AS revenue FROM income_statements) ON document_id = id
GROUP BY company_name, fiscal_year HAVING filings > 1"""

MISSING_FISCAL_YEARS = """
WITH filed AS (
  SELECT DISTINCT company_name, TRY_CAST(fiscal_year AS INT) AS year FROM gold_documents
  WHERE company_name <> 'Unknown' AND regexp_full_match(fiscal_year, '[0-9]{4}')
)
SELECT a.company_name, a.year + 1 AS first_missing, min(b.year) - 1 AS last_missing,
  min(b.year) - a.year - 1 AS missing_years
FROM filed a JOIN filed b ON a.company_name = b.company_name AND b.year > a.year
GROUP BY a.company_name, a.year HAVING missing_years > 0"""

DEFAULT_RECORD_IMPACT = f"WITH {JOINED_STATEMENTS_CTE}" + " UNION ALL".join(
    f"""
SELECT '{metric}' AS metric, count(*) AS statements, count(*) FILTER (is_default) AS default_rows,
  count(*) - count({metric}) AS null_values, count(*) FILTER ({metric} = 0 AND NOT is_default) AS other_zeros,
  avg({metric}) AS mean_all, avg({metric}) FILTER (NOT is_default) AS mean_without_defaults
FROM (
  SELECT *, (company_name = 'Unknown' AND fiscal_year = '2023' AND document_type = '10-K'
    AND {format_each("{0} = 0", statement.metrics, " AND ")}) IS TRUE AS is_default
  FROM {cte_name}
)"""
    for cte_name, statement in zip(("income", "balance", "cash"), STATEMENTS)
    for metric in statement.metrics
)

UNIT_ERROR_SUSPECTS = f"""
WITH {COMPANY_YEARS_CTE},
figures AS (FROM (UNPIVOT company_years ON revenue, total_assets INTO NAME metric VALUE value) WHERE value > 0),
medians AS (
  SELECT company_name, metric, quantile_disc(value, 0.5) AS company_median
  FROM figures GROUP BY company_name, metric HAVING count(*) >= 3
)
SELECT company_name, fiscal_year, metric, value, company_median,
  if(value > company_median, 'too_large', 'too_small') AS direction
FROM figures JOIN medians USING (company_name, metric)
WHERE value >= 300 * company_median OR value * 300 <= company_median"""

REVIEW_SAMPLE = """
SELECT id AS document_id, company_name, fiscal_year,
  row_number() OVER (stratum ORDER BY sha256('review:' || id))::INT AS draw,
  count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM gold_documents WHERE company_name <> 'Unknown'
WINDOW stratum AS (PARTITION BY fiscal_year) QUALIFY draw <= 20"""

SIMILAR_COMPANY_NAMES = """
WITH names AS (SELECT company_name AS name, count(*) AS filings FROM gold_documents GROUP BY company_name),
gaps AS (
  SELECT name, filings, left(name, place) AS head, substring(name, place + 1 + width) AS tail
  FROM names, unnest(range(length(name) + 1)) places(place), (VALUES (0), (1)) widths(width)
  WHERE place + width <= length(name)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.filings AS filings_a, b.filings AS filings_b
FROM gaps a JOIN gaps b ON a.head = b.head AND a.tail = b.tail AND a.name < b.name"""
