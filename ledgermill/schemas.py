"""Filing record fields and table schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class StatementSpec(NamedTuple):
    """One kind of financial statement: its table, its section of a record and its metrics in millions of USD."""

    table: str
    section: str
    metrics: tuple[str, str, str]


INCOME = StatementSpec(
    "income_statements",
    "income_statement",
    ("revenue", "operating_income", "net_income"),
)
BALANCE = StatementSpec(
    "balance_sheets",
    "balance_sheet",
    ("total_assets", "total_liabilities", "total_equity"),
)
CASH = StatementSpec(
    "cash_flows",
    "cash_flow",
    ("operating_cash_flow", "investing_cash_flow", "financing_cash_flow"),
)
STATEMENTS = (INCOME, BALANCE, CASH)

DOCUMENTS_TABLE = "gold_documents"
GOLD_TABLES = (DOCUMENTS_TABLE, *(statement.table for statement in STATEMENTS))
# The document key column of each table in GOLD_TABLES.
DOCUMENT_KEYS = ("id", *("document_id" for _ in STATEMENTS))

HEADER_FIELDS = ("company_name", "fiscal_year", "document_type")
METRICS = tuple(metric for statement in STATEMENTS for metric in statement.metrics)
FIELDS = HEADER_FIELDS + METRICS
FIELD_TYPES = {
    field: "string" if field in HEADER_FIELDS else "double" for field in FIELDS
}
SECTIONS = {
    "document_info": HEADER_FIELDS,
    **{statement.section: statement.metrics for statement in STATEMENTS},
}

# Placeholders for missing and non-applicable attributes.
UNKNOWN = "Unknown"
NOT_APPLICABLE = "N/A"

# Fallback record for a filing whose extraction failed.
DEFAULT_HEADERS = {
    "company_name": UNKNOWN,
    "fiscal_year": "2023",
    "document_type": "10-K",
}
DEFAULT_RECORD = {**DEFAULT_HEADERS, **dict.fromkeys(METRICS, 0.0)}

# Inline XBRL element types: numeric fact, text fact, and continuation of a text fact.
NUMERIC_TAG = "nonfraction"
TEXT_TAG = "nonnumeric"
CONTINUATION_TAG = "continuation"
FACT_TAGS = (NUMERIC_TAG, TEXT_TAG)

# Parquet options for tables with potentially very long text values. Spark reads up to a whole row group at once, and
# Snappy's compression ratio is at most 22x, so small row groups bound reader memory.
SMALL_ROW_GROUP_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 32,
}


class GoldTables(NamedTuple):
    """The documents table and the three statement tables that reference it."""

    documents: DataFrame
    income_statements: DataFrame
    balance_sheets: DataFrame
    cash_flows: DataFrame

    def of(self, statement: StatementSpec) -> DataFrame:
        """Return the table for the given statement type."""
        return getattr(self, statement.table)


def fields_to_ddl(fields: tuple[str, ...]) -> str:
    """Format record fields and their types as a DDL column list."""
    return ", ".join(f"{field} {FIELD_TYPES[field]}" for field in fields)


TABLE_SCHEMAS = {
    "raw_filings": "filing_id bigint, path string, content binary, modified_at timestamp",
    "model_messages": (
        "message_id bigint, filing_id bigint, turn bigint, role string, "
        "content array<struct<type: string, text: string>>, created_at timestamp"
    ),
    "filing_texts": "file_name string, text string",
    "reworded_texts": "file_name string, text string",
    "labelled_passages": "passage_id bigint, passage string, metric string",
    "html_filings": "file_name string, html string, received_at timestamp",
    "full_html_filings": "file_name string, html string, received_at timestamp",
    "tagged_elements": (
        "file_name string, position int, tag string, name string, text string, unit_ref string, decimals string, "
        "context_ref string, scale int, sign string, element_id string, continued_at string, received_at timestamp"
    ),
    "facts": (
        "file_name string, position int, tag string, name string, value_num double, value_text string, "
        "unit string, decimals string, context_ref string, scale int, sign string"
    ),
    "fact_contexts": "file_name string, context_ref string, period_start date, period_end date, segment string",
    "concept_map": "name string, field string, priority int",
    "income_snapshots": f"run_ts string, company string, fiscal_year string, {fields_to_ddl(INCOME.metrics)}",
    DOCUMENTS_TABLE: f"id bigint, {fields_to_ddl(HEADER_FIELDS)}, created_at timestamp",
    **{
        statement.table: f"id bigint, document_id bigint, {fields_to_ddl(statement.metrics)}, created_at timestamp"
        for statement in STATEMENTS
    },
}
