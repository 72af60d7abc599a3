"""DuckDB SQL equivalents of the queries in `plans.snapshots`."""

from ledgermill.plans.common_sql import format_each, finite_or_null
from ledgermill.schemas import INCOME

_VERSION_COLUMNS = "company, fiscal_year, revenue, operating_income, net_income"
_SNAPSHOT_CTES = f"""
runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no FROM income_snapshots GROUP BY run_ts),
sightings AS (
  SELECT DISTINCT run_ts, run_no, company, fiscal_year, {format_each(finite_or_null("{0}") + " AS {0}", INCOME.metrics)}
  FROM income_snapshots JOIN runs USING (run_ts) WHERE company <> 'Unknown' AND fiscal_year IS NOT NULL
)"""

CONSOLIDATE_SNAPSHOTS = f"""
WITH {_SNAPSHOT_CTES}
SELECT {_VERSION_COLUMNS}, min(run_ts) OVER same_key AS first_run, run_ts AS last_run,
  count(DISTINCT run_ts) OVER same_key AS runs, run_ts = (SELECT max(run_ts) FROM runs) AS in_latest_run
FROM sightings WINDOW same_key AS (PARTITION BY company, fiscal_year)
QUALIFY row_number() OVER (same_key ORDER BY run_ts DESC, {format_each("{0} DESC NULLS LAST", INCOME.metrics)}) = 1"""

SNAPSHOT_HISTORY = f"""
WITH {_SNAPSHOT_CTES},
stretches AS (
  SELECT {_VERSION_COLUMNS}, min(run_ts) AS valid_from, max(run_no) + 1 AS run_no, count(*) AS length
  FROM (SELECT *, run_no - row_number() OVER (PARTITION BY {_VERSION_COLUMNS} ORDER BY run_no) AS stretch FROM sightings)
  GROUP BY {_VERSION_COLUMNS}, stretch
)
SELECT {_VERSION_COLUMNS}, valid_from, run_ts AS valid_to, length AS runs FROM stretches LEFT JOIN runs USING (run_no)"""

SNAPSHOT_DRIFT = f"""
WITH {_SNAPSHOT_CTES},
contents AS (
  SELECT run_no, company, fiscal_year, list_sort(list([revenue, operating_income, net_income])) AS content
  FROM sightings GROUP BY run_no, company, fiscal_year
),
compared AS (
  SELECT * FROM contents
  FULL JOIN (SELECT run_no + 1 AS run_no, company, fiscal_year, content AS earlier FROM contents)
  USING (run_no, company, fiscal_year)
)
SELECT r.run_ts, p.run_ts AS previous_run,
  count(content) FILTER (earlier IS NULL) AS added, count(earlier) FILTER (content IS NULL) AS removed,
  count(content) FILTER (earlier IS NOT NULL AND content IS DISTINCT FROM earlier) AS changed,
  count(content) FILTER (content IS NOT DISTINCT FROM earlier) AS unchanged
FROM runs r JOIN runs p ON p.run_no = r.run_no - 1 LEFT JOIN compared c ON c.run_no = r.run_no
GROUP BY r.run_ts, p.run_ts"""
