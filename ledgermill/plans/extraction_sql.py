"""DuckDB SQL equivalents of the jobs in `plans.extraction`."""

from ledgermill.models import INSTRUCTIONS, PROMPT
from ledgermill.plans.common_sql import (
    ENTRIES_CTE,
    FACT_RECORDS_CTE,
    FIELD_LIST,
    METRIC_LIST,
    RECORDS,
    REPLY_KEYS_CTE,
    ascii_lower,
    close,
    format_each,
    is_json,
)
from ledgermill.plans.facts_sql import CURRENT_PERIOD_METRICS
from ledgermill.schemas import METRICS

PARSE_FILE_NAME = f"""
WITH {ENTRIES_CTE},
parts AS (
  SELECT *, unnest(regexp_extract(file_name, '(?s)^(.+)-([0-9]{{8}})[.]pdf$', ['name', 'digits'])) FROM entries
),
dates AS (SELECT *, TRY_CAST(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE) AS dated FROM parts)
SELECT filing_id, file_name, coalesce(year(dated) >= 1, false) AS follows_rule,
  if(follows_rule, name, NULL) AS company, if(follows_rule, dated, NULL) AS period_end
FROM dates"""

SUPERSEDED_FILINGS = f"""
WITH {ENTRIES_CTE}
SELECT e.filing_id, e.path, file_name, w.filing_id AS winner_id, w.path AS winner_path,
  e.content IS NOT DISTINCT FROM w.content AS same_content
FROM entries e JOIN latest w USING (file_name) WHERE e.filing_id < w.filing_id"""

BUILD_REQUESTS = f"""
WITH {ENTRIES_CTE}
SELECT file_name, filing_id, 'gpt-4o' AS model, 'json_object' AS response_format, 'file_search' AS tool,
  $${INSTRUCTIONS}$$ AS instructions, $${PROMPT}$$ AS prompt,
  octet_length(content) AS attachment_bytes, sha256(content) AS attachment_sha256
FROM latest WHERE content IS NOT NULL"""

SELECT_PASSAGES = f"""
WITH passages AS (
  SELECT file_name, (place - 1)::INT AS line_no, passage, {ascii_lower("passage")} AS folded,
    ({format_each("len(regexp_extract_all(folded, replace('{0}', '_', ' ')))", METRICS, " + ")})::INT AS score
  FROM filing_texts, unnest(regexp_split_to_array(text, '\\r?\\n')) WITH ORDINALITY AS lines(passage, place)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, line_no)::INT AS passage_rank,
  line_no, score, passage
FROM passages WHERE score > 0 QUALIFY passage_rank <= 10"""

_STATED_METRIC_PATTERN = r"""replace('{0}', '_', ' ') || '(?: was | of | at |\t)([(]?[$][0-9]+(?:,[0-9]{{3}})*(?:[.][0-9]+)?)'"""
_STATED_AMOUNT_EXPR = f"try_cast(translate(regexp_extract(folded, {_STATED_METRIC_PATTERN}, 1), '($,', '-') AS DOUBLE) AS {{0}}"


def _build_offline_model_query(passages_query: str, headers_query: str) -> str:
    return f"""
WITH sent AS (
  SELECT file_name, line_no, passage FROM ({passages_query})
  UNION
  SELECT file_name, place - 1, passage
  FROM ({headers_query}), unnest(regexp_split_to_array(text, '\\r?\\n')) WITH ORDINALITY AS lines(passage, place)
  WHERE place <= 2 AND text != ''
), requests AS (
  SELECT file_name, count(*)::INT AS lines_sent, arg_min(passage, line_no) AS cover,
    string_agg({ascii_lower("passage")}, chr(10) ORDER BY line_no) AS folded
  FROM sent GROUP BY file_name
), replies AS (SELECT *, {format_each(_STATED_AMOUNT_EXPR, METRICS, ", ")} FROM requests)
SELECT file_name, if(cover IS NULL, 'not_sent', 'replied') AS call_status, coalesce(lines_sent, 0) AS lines_sent,
  coalesce(cover, 'Unknown') AS company_name,
  if(cover IS NULL, '2023', nullif(regexp_extract(folded, 'fiscal ([0-9]{{4}})', 1), '')) AS fiscal_year,
  '10-K' AS document_type,
  {format_each("CASE WHEN cover IS NULL THEN 0 WHEN isfinite({0}) THEN {0} END AS {0}", METRICS, ", ")}
FROM filing_texts LEFT JOIN replies USING (file_name)"""


EXTRACT_FROM_PASSAGES = _build_offline_model_query(SELECT_PASSAGES, "FROM filing_texts")

_IS_STATED = f"regexp_matches(folded, {_STATED_METRIC_PATTERN})::INT"
_IS_COVERED = f"if(length(regexp_extract(rest, '(?s)^.*?' || {_STATED_METRIC_PATTERN})) BETWEEN 1 AND 400, '1', '0')"

FIT_REQUEST_TO_BUDGET = f"""
WITH RECURSIVE texts AS (
  SELECT file_name, coalesce(text, '') AS text, {ascii_lower("coalesce(text, '')")} AS folded FROM filing_texts
), starts AS (
  SELECT file_name, start::INT AS start, substr(folded, start + 1, 800) AS rest
  FROM (SELECT *, unnest(range(0, length(text), 200)) AS start FROM texts)
), windows AS (
  SELECT file_name, start, concat('0b', {format_each(_IS_COVERED, METRICS)})::BIGINT AS metrics
  FROM starts QUALIFY start = min(start) OVER (PARTITION BY file_name, metrics)
), choices AS (
  SELECT file_name, []::INT[] AS starts, 0::BIGINT AS covered FROM texts
  UNION ALL
  SELECT file_name, list_append(starts, start), covered | metrics FROM choices JOIN windows USING (file_name)
  WHERE len(starts) < 4 AND start > coalesce(starts[-1], -1) AND (covered | metrics) != covered
), best AS (
  FROM choices QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY -bit_count(covered), len(starts), starts) = 1
)
SELECT file_name, {format_each(_IS_STATED, METRICS, " + ")} AS metrics_stated,
  bit_count(covered)::INT AS metrics_covered, len(starts)::INT AS window_count, starts AS window_starts,
  list_transform(starts, lambda start: substr(text, start + 1, 400)) AS excerpts
FROM texts JOIN best USING (file_name)"""

# `shown` is the window of `text` at offset `start`, minus any trailing amount truncated by the window boundary.
_EXCERPT_COLUMNS = """substr(text, start + 1, 400) AS excerpt, regexp_extract(excerpt, '[$][0-9,.]*$') AS last,
  regexp_extract(last || substr(text, start + 401), '^[$][0-9]+(,[0-9]{3})*([.][0-9]+)?') AS whole,
  if(length(whole) > length(last), left(excerpt, length(excerpt) - length(last)), excerpt) AS shown"""

EXTRACT_WITHIN_BUDGET = _build_offline_model_query(
    f"""SELECT file_name, start // 200 + 2 AS line_no, {_EXCERPT_COLUMNS}, shown AS passage FROM filing_texts
    JOIN (SELECT file_name, unnest(window_starts) AS start FROM ({FIT_REQUEST_TO_BUDGET})) USING (file_name)""",
    f"SELECT file_name, shown AS text FROM (SELECT file_name, 0 AS start, {_EXCERPT_COLUMNS} FROM filing_texts)",
)

EXTRACT_RECORDS = f"""
WITH {RECORDS}
SELECT file_name, filing_id, extraction_status, {FIELD_LIST} FROM records"""

_UNPIVOT_METRICS = f"UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_LIST}))"
_SAME_REPORT_CONDITION = "regexp_replace(m.file_name, '[.][^.]*$', '') = regexp_replace(f.file_name, '[.][^.]*$', '')"

# Assumes replies have no braces outside the JSON record, since SQL cannot detect where a JSON value ends.
RECOVER_WRAPPED_REPLIES = f"""
WITH texts AS (SELECT *, content[1].text AS text FROM main.model_messages),
model_messages AS (
  SELECT * REPLACE ([{{'text': if({is_json("text")}, NULL, regexp_extract(text, '(?s)[{{].*[}}]'))}}] AS content)
  FROM texts
),
{RECORDS}
SELECT file_name, filing_id, {FIELD_LIST} FROM accepted WHERE extraction_status = 'ok'
"""

FILL_GAPS_FROM_FACTS = f"""
WITH {RECORDS}, tagged AS ({CURRENT_PERIOD_METRICS}),
gaps AS (SELECT * FROM accepted {_UNPIVOT_METRICS} WHERE value IS NULL AND contains(file_name, '.')),
known AS (SELECT * FROM tagged {_UNPIVOT_METRICS} WHERE value IS NOT NULL AND contains(file_name, '.'))
SELECT m.file_name, m.metric, max(f.file_name) AS fact_file, arg_max(f.value, f.file_name) AS value
FROM gaps m JOIN known f ON m.metric = f.metric AND {_SAME_REPORT_CONDITION} GROUP BY m.file_name, m.metric"""

RECONCILE_REPLIES_WITH_FACTS = f"""
WITH {RECORDS}, {FACT_RECORDS_CTE},
said AS (SELECT * FROM records {_UNPIVOT_METRICS} WHERE extraction_status = 'ok' AND contains(file_name, '.')),
tagged AS (SELECT * FROM fact_records {_UNPIVOT_METRICS} WHERE contains(file_name, '.'))
SELECT m.file_name AS model_file, f.file_name AS fact_file, m.metric, m.value AS model_value, f.value AS fact_value,
  CASE WHEN m.value IS NULL OR f.value IS NULL THEN 'missing'
       WHEN {close("m.value", "f.value")} THEN 'match'
       WHEN {close("m.value", "-f.value")} THEN 'sign'
       WHEN {close("m.value * 1000", "f.value")} OR {close("m.value", "f.value * 1000")} THEN 'unit'
       ELSE 'different' END AS outcome
FROM said m JOIN tagged f ON m.metric = f.metric AND {_SAME_REPORT_CONDITION}"""

GROUND_METRICS_IN_TEXT = f"""
WITH {RECORDS},
said AS (
  SELECT file_name, metric, value FROM records {_UNPIVOT_METRICS}
  WHERE extraction_status = 'ok' AND value IS NOT NULL
    AND file_name IN (SELECT file_name FROM filing_texts WHERE text IS NOT NULL)
),
written AS (
  SELECT file_name, place - 1 AS line_no,
    replace(unnest(regexp_extract_all(line, '[0-9]+(,[0-9]{{3}})*([.][0-9]+)?')), ',', '')::DOUBLE AS number
  FROM filing_texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS lines(line, place)
)
SELECT s.file_name, metric, value, count(number) AS mentions, min(line_no)::INT AS first_line, mentions > 0 AS grounded
FROM said s LEFT JOIN written w ON s.file_name = w.file_name AND number = abs(value)
GROUP BY s.file_name, metric, value"""

REPLY_KEY_CENSUS = f"""
WITH {REPLY_KEYS_CTE},
found AS (
  SELECT section, NULL AS field, type, section IN (SELECT section FROM asked) AS expected FROM sections
  UNION ALL
  SELECT section, field, type, asked.field IS NOT NULL FROM fields LEFT JOIN asked USING (section, field)
)
SELECT section, field,
  CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
       ELSE lower(type) END AS json_type,
  count(*) AS messages, expected
FROM found GROUP BY ALL"""

MODEL_LATENCY = """
WITH requests AS (SELECT filing_id, min(created_at) AS sent FROM model_messages WHERE role = 'user' GROUP BY filing_id),
timed AS (
  SELECT make_timestamp(epoch_us(sent))::DATE AS request_day,
    (SELECT epoch_us(min(created_at)) FROM model_messages m
     WHERE m.filing_id = r.filing_id AND role = 'assistant' AND created_at >= sent) - epoch_us(sent) AS micros
  FROM requests r
),
days AS (
  SELECT request_day, count(*) AS requests, count(micros) AS answered, list_sort(list(micros / 1e6)) AS seconds
  FROM timed GROUP BY request_day
)
SELECT request_day, requests, answered, seconds[(answered + 1) // 2] AS p50_seconds,
  seconds[(19 * answered + 19) // 20] AS p95_seconds, seconds[answered] AS max_seconds
FROM days"""
