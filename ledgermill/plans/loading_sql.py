"""DuckDB SQL equivalents of the jobs in `plans.loading`. The HTML load has no SQL equivalent."""

from ledgermill.plans.analyses_sql import REPORT_SECTION_CTES, REPORT_VALUES
from ledgermill.plans.common_sql import FIELD_LIST, RECORDS, WIDE_CTE
from ledgermill.schemas import SECTIONS

FILINGS_TO_REPORT = f"""
WITH {RECORDS},
income AS (SELECT *, file_name AS document_id, file_name AS statement_id FROM accepted),
balance AS (SELECT * FROM income),
cash AS (SELECT * EXCLUDE (revenue, net_income) FROM income),
{REPORT_SECTION_CTES}
{REPORT_VALUES}"""

VALIDATE_RECORDS = (
    f"WITH {RECORDS} SELECT file_name, reason IS NULL AS accepted, reason FROM records"
)

ASSIGN_DOCUMENT_IDS = f"""
WITH {RECORDS}
SELECT file_name, first_filing_id, row_number() OVER (ORDER BY first_filing_id) AS document_id FROM accepted"""

REFRESH_GOLD_TABLES = f"""
WITH {RECORDS}
SELECT file_name, row_number() OVER (ORDER BY first_filing_id) AS document_id, {FIELD_LIST} FROM accepted"""

BUCKET_GOLD_TABLES = f"WITH {WIDE_CTE} SELECT * FROM wide"

UPSERT_GOLD_TABLES = f"""
WITH {RECORDS}, {WIDE_CTE},
batch AS (
  SELECT * FROM accepted WHERE extraction_status = 'ok'
  QUALIFY filing_id = max(filing_id) OVER (PARTITION BY company_name, fiscal_year)
)
SELECT {FIELD_LIST}, 'kept' AS change FROM wide ANTI JOIN batch USING (company_name, fiscal_year)
UNION ALL SELECT {FIELD_LIST}, 'replaced' FROM batch SEMI JOIN wide USING (company_name, fiscal_year)
UNION ALL SELECT {FIELD_LIST}, 'inserted' FROM batch ANTI JOIN wide USING (company_name, fiscal_year)"""

WRITE_RESULTS_JSON = f"""
WITH {RECORDS}
SELECT file_name, {", ".join(f"struct_pack({', '.join(fields)}) AS {name}" for name, fields in SECTIONS.items())}
FROM records"""

PROCESSING_SUMMARY = f"""
WITH {RECORDS}
SELECT file_name, entries, fiscal_year, extraction_status, reason,
  extraction_status = 'ok' AND reason IS NULL AS succeeded
FROM records"""
