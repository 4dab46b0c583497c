"""Reference SQL (DuckDB dialect) for the cleaning steps, used as a test oracle.

The statements read the two export tables as views ``export_2016`` and
``export_2018`` and restate, in plain SQL, what the DataFrame operators
compute.  ``CLEANING_CTES`` defines the stages as common table expressions
(``raw``, ``typed_raw``, ``scoped``, ``clean``) so each statement below can
select from the stage it describes.
"""

from __future__ import annotations

from fundscope.schema import NULL_TOKENS, SHARED_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END"


def _num(c: str) -> str:
    shape = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    v = f"CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _ts(c: str) -> str:
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _id(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS BIGINT) END")


_SHARED_2016 = ", ".join(f"{_nt(c)} AS {c}" for c in SHARED_COLUMNS)
_SHARED_2018 = _SHARED_2016
_TIE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in SHARED_COLUMNS[1:] + ["usd_goal_real", "usd_pledged_real"])

CLEANING_CTES = f"""
WITH t16 AS (
  SELECT {_SHARED_2016}, CAST(2016 AS BIGINT) AS snapshot_year FROM export_2016
), t18 AS (
  SELECT {_SHARED_2018}, CAST(2018 AS BIGINT) AS snapshot_year,
         {_nt('usd_goal_real')} AS usd_goal_real, {_nt('usd_pledged_real')} AS usd_pledged_real
  FROM export_2018
), flags18 AS (
  SELECT count(usd_goal_real) = 0 AS goal_fill, count(usd_pledged_real) = 0 AS pledged_fill FROM t18
), raw AS (
  SELECT {", ".join(SHARED_COLUMNS)}, snapshot_year,
         CASE WHEN upper(currency) = 'USD' THEN goal END AS usd_goal_real,
         CASE WHEN upper(currency) = 'USD' THEN usd_pledged END AS usd_pledged_real
  FROM t16
  UNION ALL
  SELECT {", ".join(SHARED_COLUMNS)}, snapshot_year,
         CASE WHEN f.goal_fill THEN CASE WHEN upper(currency) = 'USD' THEN goal END
              ELSE usd_goal_real END AS usd_goal_real,
         CASE WHEN f.pledged_fill THEN CASE WHEN upper(currency) = 'USD' THEN usd_pledged END
              ELSE usd_pledged_real END AS usd_pledged_real
  FROM t18, flags18 f
), distinct_raw AS (
  SELECT DISTINCT * FROM raw
), typed_raw AS (
  SELECT {_id('id')} AS id, name, category, main_category, currency,
         {_ts('deadline')} AS deadline, {_num('goal')} AS goal, {_ts('launched')} AS launched,
         {_num('pledged')} AS pledged, state, {_num('backers')} AS backers, country,
         {_num('usd_pledged')} AS usd_pledged, snapshot_year,
         {_num('usd_goal_real')} AS usd_goal_real, {_num('usd_pledged_real')} AS usd_pledged_real
  FROM distinct_raw
), scoped AS (
  SELECT id, name, category, main_category, currency, deadline, goal, launched, pledged,
         lower(trim(state)) AS state, backers, country, usd_pledged, snapshot_year,
         usd_goal_real, coalesce(usd_pledged_real, 0.0) AS usd_pledged_real
  FROM typed_raw
  WHERE state IN ('successful', 'failed') AND upper(country) = 'US'
    AND upper(currency) = 'USD' AND usd_goal_real > 0
), clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY snapshot_year DESC, {_TIE_ORDER}) AS rn
    FROM scoped)
  WHERE rn = 1
)
"""

LOAD_ALL_RAW_SQL = CLEANING_CTES + "SELECT * FROM raw"

EXACT_DUPLICATE_COUNT_SQL = CLEANING_CTES + """
SELECT CAST((SELECT count(*) FROM raw) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM raw) - (SELECT count(*) FROM distinct_raw) AS BIGINT)
         AS duplicates_removed
"""

TYPED_RAW_EXPORTS_SQL = CLEANING_CTES + "SELECT * FROM typed_raw"

SCOPED_ROWS_SQL = CLEANING_CTES + "SELECT * FROM scoped"

CLEAN_EXPORTS_SQL = CLEANING_CTES + "SELECT * FROM clean"

SNAPSHOT_SUMMARY_SQL = CLEANING_CTES + """
SELECT snapshot_year, CAST(count(*) AS BIGINT) AS rows_after_filters,
       count(*) FILTER (WHERE state = 'successful') / count(*) AS success_rate
FROM scoped GROUP BY snapshot_year ORDER BY snapshot_year
"""

USD_BACKFILL_DECISIONS_SQL = CLEANING_CTES + """
SELECT CAST(2016 AS BIGINT) AS snapshot_year, TRUE AS goal_backfilled, TRUE AS pledged_backfilled
UNION ALL
SELECT CAST(2018 AS BIGINT), goal_fill, pledged_fill FROM flags18
"""
