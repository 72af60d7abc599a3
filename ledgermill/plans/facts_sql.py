"""DuckDB SQL equivalents of the jobs in `plans.facts`, except for the HTML parsing and approximate jobs."""

from ledgermill.plans.common_sql import (
    AMOUNTS_CTE,
    BEST_METRIC_AGGREGATES,
    FACT_RECORDS_CTE,
    FIELD_LIST,
    FILER_EXPR,
    IS_PLAIN_NUMBER,
    NUMBER_TEXT_EXPR,
    ascii_lower,
    close,
    finite_or_null,
    stripped,
)

NORMALIZE_TO_MILLIONS = f"""
WITH {AMOUNTS_CTE}
SELECT file_name, position, coalesce(name, 'Unknown') AS name, coalesce(unit_ref, 'Unknown') AS unit,
  coalesce(decimals, 'Unknown') AS decimals, {finite_or_null("number")} AS value_num, {finite_or_null("value")} AS value_millions
FROM numbers"""

RECORDS_FROM_FACTS = (
    f"WITH {FACT_RECORDS_CTE} SELECT file_name, {FIELD_LIST} FROM fact_records"
)

FIND_BALANCING_FACTS = f"""
WITH {AMOUNTS_CTE},
ranked AS (
  SELECT file_name, field, position,
    ({NUMBER_TEXT_EXPR} || 'e' || (coalesce(scale, 0)::BIGINT - 6))::DOUBLE * if(sign = '-', -1, 1) AS amount,
    row_number() OVER (PARTITION BY file_name, field ORDER BY priority, position) AS rank
  FROM amounts JOIN concept_map USING (name)
), candidates AS (
  FROM ranked QUALIFY rank = min(rank) OVER (PARTITION BY file_name, field, amount)
), triples AS (
  SELECT file_name, a, l, e, coalesce(
    abs(a.amount - l.amount - e.amount) <= 1e-9 * greatest(abs(a.amount), abs(l.amount), abs(e.amount)), false
  ) AS balances, coalesce(greatest(a.rank, l.rank, e.rank), 1) = 1 AS is_first
  FROM (SELECT DISTINCT file_name FROM elements)
  LEFT JOIN (FROM candidates WHERE field = 'total_assets') a USING (file_name)
  LEFT JOIN (FROM candidates WHERE field = 'total_liabilities') l USING (file_name)
  LEFT JOIN (FROM candidates WHERE field = 'total_equity') e USING (file_name)
)
SELECT file_name,
  CASE WHEN balances THEN if(is_first, 'kept', 'changed')
       WHEN a.rank + l.rank + e.rank IS NULL THEN 'incomplete' ELSE 'unbalanced' END AS status,
  a.amount AS total_assets, l.amount AS total_liabilities, e.amount AS total_equity,
  a.position AS assets_position, l.position AS liabilities_position, e.position AS equity_position
FROM triples WHERE balances OR is_first
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY balances DESC, a.rank, l.rank, e.rank) = 1"""

BALANCED_RECORDS_FROM_FACTS = f"""
SELECT file_name, {FIELD_LIST}
FROM (SELECT * EXCLUDE (total_assets, total_liabilities, total_equity) FROM ({RECORDS_FROM_FACTS}))
JOIN ({FIND_BALANCING_FACTS}) USING (file_name)"""

CURRENT_PERIOD_METRICS = f"""
WITH {AMOUNTS_CTE},
periods AS (SELECT *, period_end - period_start BETWEEN 350 AND 380 AS yearly FROM contexts WHERE segment IS NULL),
year_ends AS (SELECT file_name, max(period_end) AS year_end FROM periods WHERE yearly GROUP BY file_name),
metrics AS (
  SELECT file_name, {BEST_METRIC_AGGREGATES}
  FROM amounts JOIN concept_map USING (name) JOIN periods USING (file_name, context_ref)
  JOIN year_ends USING (file_name)
  WHERE {ascii_lower("unit_ref")} = 'usd' AND period_end = year_end AND (yearly OR period_start IS NULL)
  GROUP BY file_name
)
SELECT * FROM (SELECT DISTINCT file_name FROM elements)
LEFT JOIN year_ends USING (file_name) LEFT JOIN metrics USING (file_name)"""

CONTINUED_TEXT_FACTS = f"""
WITH RECURSIVE pieces AS (SELECT DISTINCT *, nullif({stripped("text")}, '') AS piece FROM tagged_elements),
targets AS (
  SELECT * FROM pieces WHERE tag = 'continuation'
  QUALIFY position = min(position) OVER (PARTITION BY file_name, element_id)
),
chains AS (
  SELECT file_name, position, name, [position] AS visited, continued_at, coalesce(piece, '') AS full_text
  FROM pieces WHERE tag = 'nonnumeric'
  UNION ALL
  SELECT c.file_name, c.position, c.name, list_append(visited, t.position), t.continued_at,
    concat_ws(' ', nullif(full_text, ''), t.piece)
  FROM chains c JOIN targets t ON t.file_name = c.file_name AND t.element_id = c.continued_at
  WHERE NOT list_contains(visited, t.position)
)
SELECT c.file_name, c.position, coalesce(c.name, 'Unknown') AS name, len(visited)::INT AS pieces,
  CASE WHEN c.continued_at IS NULL THEN 'complete' WHEN t.position IS NULL THEN 'broken' ELSE 'loop' END AS end_state,
  full_text
FROM chains c LEFT JOIN targets t ON t.file_name = c.file_name AND t.element_id = c.continued_at
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY c.file_name, c.position)"""

RESTATED_AMOUNTS = f"""
WITH {AMOUNTS_CTE}
SELECT {FILER_EXPR} AS filer, name, unit_ref, period_start, period_end,
  min(file_name) AS first_file, first(value ORDER BY file_name, position) AS first_value,
  max(file_name) AS last_file, first(value ORDER BY file_name DESC, position) AS last_value
FROM amounts JOIN concept_map USING (name) JOIN contexts USING (file_name, context_ref)
WHERE regexp_full_match(file_name, '(?s).+-[0-9]{{8}}[.]htm') AND period_end IS NOT NULL AND segment IS NULL
GROUP BY ALL HAVING NOT {close("first_value", "last_value")}"""

INCONSISTENT_FACTS = f"""
WITH {AMOUNTS_CTE}
SELECT file_name, name, context_ref, unit_ref, count(*) AS occurrences, min(value) AS min_value, max(value) AS max_value
FROM amounts WHERE name IS NOT NULL AND context_ref IS NOT NULL
GROUP BY ALL HAVING NOT {close("min_value", "max_value")}"""

SEGMENT_SUM_CHECK = f"""
WITH {AMOUNTS_CTE},
shown AS (
  SELECT * FROM amounts JOIN contexts USING (file_name, context_ref) WHERE name IS NOT NULL AND period_end IS NOT NULL
  QUALIFY position = min(position) OVER (PARTITION BY file_name, name, unit_ref, period_start, period_end, segment)
)
SELECT file_name, name, unit_ref, period_start, period_end, max(value) FILTER (segment IS NULL) AS total,
  count(segment) AS segments, sum(value) FILTER (segment IS NOT NULL) AS segment_sum,
  abs(segment_sum - total) <= 0.005 * abs(total) AS adds_up
FROM shown GROUP BY file_name, name, unit_ref, period_start, period_end HAVING total IS NOT NULL AND segments > 0"""

DROPPED_NUMBER_AUDIT = f"""
WITH shown AS (
  SELECT DISTINCT file_name, position, coalesce(text, '') AS text FROM tagged_elements WHERE tag = 'nonfraction'
)
SELECT regexp_replace(regexp_replace({NUMBER_TEXT_EXPR}, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
  count(*) AS elements, count(DISTINCT file_name) AS files, count(*) / (SELECT count(*) FROM shown) AS share
FROM shown WHERE NOT {IS_PLAIN_NUMBER} GROUP BY shape"""

CONCEPT_USAGE = f"""
WITH facts AS (
  SELECT DISTINCT file_name, position, coalesce(name, 'Unknown') AS name
  FROM tagged_elements WHERE tag IN ('nonfraction', 'nonnumeric')
)
SELECT name, field, count(position) AS elements, count(DISTINCT file_name) AS files, count(DISTINCT {FILER_EXPR}) AS filers
FROM facts FULL JOIN concept_map USING (name) GROUP BY name, field"""

INHERIT_CONCEPT_FIELDS = f"""
WITH RECURSIVE {AMOUNTS_CTE},
shown AS (
  SELECT DISTINCT {FILER_EXPR} AS filer, file_name, name, number, scale, sign, period_start, period_end
  FROM numbers JOIN contexts USING (file_name, context_ref) WHERE number <> 0 AND segment IS NULL
),
links AS (
  SELECT DISTINCT a.name, b.name AS other
  FROM shown a JOIN shown b ON a.filer = b.filer AND a.number = b.number AND a.period_end = b.period_end
    AND a.scale IS NOT DISTINCT FROM b.scale AND a.sign IS NOT DISTINCT FROM b.sign
    AND a.period_start IS NOT DISTINCT FROM b.period_start AND a.file_name <> b.file_name AND a.name <> b.name
  GROUP BY a.filer, a.name, b.name HAVING count(DISTINCT a.period_end) >= 2
),
reached(name, hops, source_name) USING KEY (name) AS (
  SELECT name, 0, name FROM concept_map
  UNION ALL
  SELECT other, min(hops) + 1, min(source_name) FROM reached JOIN links USING (name)
  WHERE other NOT IN (SELECT name FROM recurring.reached) GROUP BY other
)
SELECT r.name, hops, source_name, field FROM reached r JOIN concept_map m ON m.name = source_name WHERE hops > 0"""

COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE filers AS (SELECT {FILER_EXPR} AS filer, count(DISTINCT file_name) AS files FROM tagged_elements GROUP BY 1),
claims AS (
  SELECT DISTINCT {FILER_EXPR} AS filer, {ascii_lower(stripped("text"))} AS company
  FROM tagged_elements JOIN concept_map USING (name)
  WHERE tag = 'nonnumeric' AND field = 'company_name' AND company <> ''
),
reach(filer, member) AS (
  SELECT filer, filer FROM filers
  UNION
  SELECT r.filer, b.filer FROM reach r JOIN claims a ON a.filer = r.member JOIN claims b ON a.company = b.company
)
SELECT r.filer, min(member) AS group_code, count(*) AS group_filers, sum(files)::BIGINT AS group_files
FROM reach r JOIN filers f ON f.filer = r.member GROUP BY r.filer"""
