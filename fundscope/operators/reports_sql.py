"""Reference SQL (DuckDB dialect) for the grouped reports, used as a test oracle.

Each statement selects from the ``clean`` stage of ``CLEANING_CTES`` (the
cleaned campaign table) or, for the per-year summary, from ``scoped``.
"""

from __future__ import annotations

from fundscope.operators.cleaning_sql import CLEANING_CTES

_RATE = "count(*) FILTER (WHERE state = 'successful') / count(*)"

COUNT_BY_CATEGORY_SQL = CLEANING_CTES + """
SELECT main_category, CAST(count(*) AS BIGINT) AS n FROM clean
GROUP BY main_category ORDER BY n DESC
"""

TOP_SUCCESS_RATE_SQL = CLEANING_CTES + f"""
SELECT main_category, {_RATE} AS success_rate FROM clean
GROUP BY main_category ORDER BY success_rate DESC, main_category ASC NULLS LAST LIMIT 5
"""

TOP_SUCCESS_RATE_WITH_N_SQL = CLEANING_CTES + f"""
SELECT main_category, CAST(count(*) AS BIGINT) AS n, {_RATE} AS success_rate FROM clean
GROUP BY main_category ORDER BY success_rate DESC, main_category ASC NULLS LAST LIMIT 5
"""

CATEGORY_GOAL_STATS_SQL = CLEANING_CTES + """
SELECT CAST(count(*) AS BIGINT) AS n, avg(usd_goal_real) AS avg_goal FROM clean
WHERE main_category = 'Games'
"""

COUNT_BY_SNAPSHOT_SQL = CLEANING_CTES + """
SELECT snapshot_year, CAST(count(*) AS BIGINT) AS n FROM clean
GROUP BY snapshot_year ORDER BY snapshot_year
"""

CATEGORY_ROWS_SQL = CLEANING_CTES + "SELECT * FROM clean WHERE main_category = 'Games'"

PREVIEW_ROWS_SQL = CLEANING_CTES + "SELECT * FROM clean ORDER BY id ASC NULLS LAST LIMIT 5"

STATE_COUNTS_SQL = CLEANING_CTES + """
SELECT state, CAST(count(*) AS BIGINT) AS n FROM clean WHERE state IS NOT NULL
GROUP BY state ORDER BY n DESC
"""

SUCCESS_RATE_BY_CATEGORY_SQL = CLEANING_CTES + f"""
SELECT main_category, {_RATE} AS success_rate FROM clean WHERE main_category IS NOT NULL
GROUP BY main_category ORDER BY success_rate ASC
"""

SUCCESS_RATE_BY_LAUNCH_YEAR_SQL = CLEANING_CTES + f"""
SELECT CAST(year(launched) AS INTEGER) AS launch_year, CAST(count(*) AS BIGINT) AS n, {_RATE} AS success_rate
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST
"""

GOAL_BAND_SUCCESS_SQL = CLEANING_CTES + f"""
SELECT CAST(floor(log10(usd_goal_real)) AS INTEGER) AS goal_band, CAST(count(*) AS BIGINT) AS n,
       {_RATE} AS success_rate, avg(backers) AS avg_backers
FROM clean WHERE usd_goal_real > 0 GROUP BY 1 ORDER BY 1
"""

_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "name", "category", "main_category", "currency", "deadline", "goal", "launched", "pledged", "state",
    "backers", "country", "usd_pledged", "usd_goal_real", "usd_pledged_real"))

OUTCOME_TRANSITIONS_SQL = CLEANING_CTES + f"""
, per_year AS (
  SELECT id, snapshot_year, state FROM (
    SELECT id, snapshot_year, state,
           row_number() OVER (PARTITION BY id, snapshot_year ORDER BY {_TIE}) AS rn
    FROM typed_raw WHERE id IS NOT NULL)
  WHERE rn = 1
)
SELECT o.state AS state_2016, n.state AS state_2018, CAST(count(*) AS BIGINT) AS n
FROM per_year o JOIN per_year n ON o.id = n.id AND o.snapshot_year = 2016 AND n.snapshot_year = 2018
GROUP BY 1, 2 ORDER BY n DESC
"""
