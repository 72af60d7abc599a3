"""DuckDB SQL equivalents of the queries in `plans.steps`, except for HTML parsing."""

from ledgermill.plans.analyses_sql import ORDER_BY_FILING
from ledgermill.plans.common_sql import (
    ANSWERS_CTE,
    ENTRIES_CTE,
    FIELD_LIST,
    IS_PLAIN_NUMBER,
    JOINED_STATEMENTS_CTE,
    NUMBER_TEXT_EXPR,
    RECORDS,
    stripped,
)

LATEST_PER_FILE_NAME = f"WITH {ENTRIES_CTE} SELECT file_name, filing_id, path, first_filing_id, entries FROM latest"

LATEST_ASSISTANT_REPLY = f"WITH {ANSWERS_CTE} SELECT * FROM answers"

DEFAULT_RECORD = f"""
WITH {RECORDS} SELECT file_name, extraction_status, {FIELD_LIST} FROM records WHERE extraction_status <> 'ok'"""

PARSE_NUMBER = f"""
SELECT DISTINCT file_name, position, coalesce(name, 'Unknown') AS name, text, {stripped("text")} AS stripped,
  {NUMBER_TEXT_EXPR} AS without_commas, {IS_PLAIN_NUMBER} AS is_plain_number,
  if(is_plain_number, TRY_CAST(without_commas AS DOUBLE), NULL) AS value_num
FROM tagged_elements WHERE tag = 'nonfraction'"""

_SELECT_ALL_COLUMNS = (
    f"WITH {JOINED_STATEMENTS_CTE} SELECT document_id, * EXCLUDE (document_id)"
)
_COMPANY_WINDOW = f"WINDOW filings AS (PARTITION BY company_name {ORDER_BY_FILING})"

JOIN_INCOME = f"{_SELECT_ALL_COLUMNS} FROM income"

JOIN_BALANCE = f"{_SELECT_ALL_COLUMNS} FROM balance"

JOIN_INCOME_CASH = f"""{_SELECT_ALL_COLUMNS} FROM cash
JOIN (SELECT document_id, statement_id AS income_statement_id, revenue, operating_income, net_income FROM income)
USING (document_id)"""

LAG_REVENUE = f"{_SELECT_ALL_COLUMNS}, lag(revenue) OVER filings AS previous_revenue FROM income {_COMPANY_WINDOW}"

LAG_BALANCE = f"""{_SELECT_ALL_COLUMNS},
  lag(total_assets) OVER filings AS previous_total_assets,
  lag(total_liabilities) OVER filings AS previous_total_liabilities
FROM balance {_COMPANY_WINDOW}"""
