"""DuckDB SQL expressions and CTEs shared by the `_sql` modules."""

from ledgermill.schemas import (
    DEFAULT_RECORD,
    FIELDS,
    HEADER_FIELDS,
    METRICS,
    SECTIONS,
    STATEMENTS,
)


def format_each(template: str, names, separator: str = ", ") -> str:
    """Format `template` once per name, substituting the name for `{0}`, and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round2(expr: str) -> str:
    """Round to two decimal places using the double's shortest decimal representation, so 1.005 becomes 1.01."""
    return f"coalesce(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE, {expr})"


def percent_change(current: str, previous: str) -> str:
    return round2(f"({current} - {previous}) / nullif({previous}, 0) * 100")


def close(left: str, right: str) -> str:
    return f"abs(({left}) - ({right})) <= 1e-9 * greatest(abs({left}), abs({right}))"


def stripped(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def is_json(expr: str) -> str:
    """Build a JSON validity check that also rejects trailing commas outside strings, which `json_valid` accepts."""
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"coalesce(json_valid({expr}) AND NOT regexp_matches({without_strings}, ',\s*[\]}}]'), false)"


FIELD_LIST = ", ".join(FIELDS)
METRIC_LIST = ", ".join(METRICS)
FILER_EXPR = "regexp_replace(file_name, '-[^-]*$', '')"
NUMBER_TEXT_EXPR = f"replace({stripped('text')}, ',', '')"
IS_PLAIN_NUMBER = f"regexp_full_match({NUMBER_TEXT_EXPR}, '-?[0-9]+([.][0-9]+)?')"
JSON_NUMBER_PATTERN = "-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"

ENTRIES_CTE = """
entries AS (SELECT *, string_split(path, '/')[-1] AS file_name FROM raw_filings),
latest AS (
  SELECT *, min(filing_id) OVER names AS first_filing_id, count(*) OVER names AS entries
  FROM entries WINDOW names AS (PARTITION BY file_name) QUALIFY filing_id = max(filing_id) OVER names
)"""

ANSWERS_CTE = """
answers AS (
  SELECT filing_id, message_id, content[1].text AS reply FROM model_messages WHERE role = 'assistant'
  QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY turn DESC, message_id DESC) = 1
)"""

REPLY_KEYS_CTE = f"""
replies AS (
  SELECT DISTINCT message_id, content[1].text AS reply, {is_json("content[1].text")} AS is_json
  FROM model_messages WHERE role = 'assistant'
),
sections AS (
  SELECT message_id, key AS section, type, value
  FROM replies, json_each(CASE WHEN is_json AND regexp_matches(reply, '^\\s*[{{]') THEN reply END)
  QUALIFY row_number() OVER (PARTITION BY message_id, key ORDER BY id DESC) = 1
),
fields AS (
  SELECT message_id, section, f.key AS field, f.type, f.value ->> '$' AS text
  FROM sections s, json_each(CASE WHEN s.type = 'OBJECT' THEN s.value END) f
  QUALIFY row_number() OVER (PARTITION BY message_id, section, f.key ORDER BY f.id DESC) = 1
),
asked(section, field) AS (
  VALUES {", ".join(f"('{section}', '{field}')" for section, fields in SECTIONS.items() for field in fields)}
)"""

PARSED_REPLIES_CTE = f"""{REPLY_KEYS_CTE},
typed AS (
  SELECT *,
    CASE WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text END AS header,
    CASE WHEN regexp_full_match(text, '{JSON_NUMBER_PATTERN}') THEN {finite_or_null("TRY_CAST(text AS DOUBLE)")} END AS metric
  FROM fields JOIN asked USING (section, field)
),
parsed AS (
  SELECT message_id, is_json,
    {format_each("max(header) FILTER (field = '{0}') AS {0}", HEADER_FIELDS)},
    {format_each("max(metric) FILTER (field = '{0}') AS {0}", METRICS)},
    CASE WHEN count(field) < 12 THEN 'missing_key'
         WHEN bool_or(section = 'document_info' AND header IS NULL) THEN 'null_header'
         WHEN bool_or(section <> 'document_info' AND metric IS NULL AND type <> 'NULL') THEN 'bad_metric' END AS reason
  FROM replies LEFT JOIN typed USING (message_id) WHERE is_json GROUP BY message_id, is_json
)"""

FIELDS_OR_DEFAULTS = ", ".join(
    f"if(is_json, {name}, {value!r}) AS {name}"
    for name, value in DEFAULT_RECORD.items()
)

RECORDS = f"""{ENTRIES_CTE}, {ANSWERS_CTE}, {PARSED_REPLIES_CTE},
records AS (
  SELECT file_name, filing_id, first_filing_id, entries, reason, {FIELDS_OR_DEFAULTS},
    CASE WHEN is_json THEN 'ok' WHEN message_id IS NULL THEN 'no_reply' ELSE 'unparsable' END AS extraction_status
  FROM latest LEFT JOIN answers USING (filing_id) LEFT JOIN parsed USING (message_id)
),
accepted AS (SELECT * FROM records WHERE reason IS NULL)"""

JOINED_STATEMENTS_CTE = ", ".join(f"""
{alias} AS (
  SELECT s.id AS statement_id, document_id, company_name, fiscal_year, document_type,
    {format_each(finite_or_null("{0}") + " AS {0}", statement.metrics)}
  FROM {statement.table} s JOIN gold_documents d ON s.document_id = d.id
)""" for alias, statement in zip(("income", "balance", "cash"), STATEMENTS))

_LATEST_ROW_JOIN = """
  LEFT JOIN (FROM {0} QUALIFY id = max(id) OVER (PARTITION BY document_id)) {0} ON {0}.document_id = d.id"""

WIDE_CTE = f"""
wide AS (
  SELECT d.id AS document_id, {FIELD_LIST}
  FROM gold_documents d {format_each(_LATEST_ROW_JOIN, [statement.table for statement in STATEMENTS], "")}
)"""

COMPANY_YEARS_CTE = f"""{WIDE_CTE},
company_years AS (
  SELECT company_name, fiscal_year, TRY_CAST(fiscal_year AS INT) AS year, document_id,
    {format_each(finite_or_null("{0}") + " AS {0}", METRICS)}
  FROM wide WHERE company_name <> 'Unknown' AND regexp_full_match(fiscal_year, '[0-9]{{4}}')
  QUALIFY document_id = max(document_id) OVER (PARTITION BY company_name, fiscal_year)
)"""

AMOUNTS_CTE = f"""
elements AS (SELECT DISTINCT * FROM tagged_elements),
numbers AS (
  SELECT *, TRY_CAST({NUMBER_TEXT_EXPR} AS DOUBLE) AS number,
    number * pow(10, coalesce(scale, 0)::DOUBLE - 6) * if(sign = '-', -1, 1) AS value
  FROM elements WHERE tag = 'nonfraction' AND {IS_PLAIN_NUMBER}
),
amounts AS (SELECT * FROM numbers WHERE isfinite(value)),
contexts AS (SELECT DISTINCT * FROM fact_contexts)"""

BEST_METRIC_AGGREGATES = format_each(
    "first(value ORDER BY priority, position) FILTER (field = '{0}') AS {0}", METRICS
)

FACT_RECORDS_CTE = f"""{AMOUNTS_CTE},
texts AS (SELECT *, {stripped("coalesce(text, '')")} AS value FROM elements WHERE tag = 'nonnumeric'),
fact_records AS (
  SELECT * FROM (SELECT file_name, count(*) AS elements FROM elements GROUP BY file_name)
  LEFT JOIN (
    SELECT file_name, {format_each("first(value ORDER BY priority, position) FILTER (field = '{0}') AS {0}", HEADER_FIELDS)}
    FROM texts JOIN concept_map USING (name) GROUP BY file_name
  ) USING (file_name)
  LEFT JOIN (
    SELECT file_name, {BEST_METRIC_AGGREGATES} FROM amounts JOIN concept_map USING (name) GROUP BY file_name
  ) USING (file_name)
)"""
