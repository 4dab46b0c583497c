"""Reference SQL (DuckDB dialect) for the table profiles, used as a test oracle.

Each statement selects from the ``clean`` stage of ``CLEANING_CTES``.
"""

from __future__ import annotations

from fundscope.operators.cleaning_sql import CLEANING_CTES
from fundscope.schema import (
    COLUMN_DESCRIPTIONS, DEFAULT_DESCRIPTION, NUMERIC_COLUMNS, PROJECTS_SCHEMA, TEXT_COLUMNS,
    TIMESTAMP_COLUMNS,
)

_COLS = [f.name for f in PROJECTS_SCHEMA.fields]
_TYPES = {f.name: f.dataType.simpleString() for f in PROJECTS_SCHEMA.fields}


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


NULL_COUNTS_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM clean"
    for c in _COLS)

MISSING_REPORT_SQL = CLEANING_CTES + ", nulls AS (" + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM clean"
    for c in _COLS) + ")\nSELECT * FROM nulls WHERE null_count > 0 ORDER BY null_count DESC"

DATA_DICTIONARY_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, {_q(c)} AS column_name, {_q(_TYPES[c])} AS dtype, "
    f"CAST(count({c}) AS BIGINT) AS non_null, "
    f"{_q(COLUMN_DESCRIPTIONS.get(c.lower(), DEFAULT_DESCRIPTION))} AS description FROM clean"
    for i, c in enumerate(_COLS))

TABLE_INFO_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, {_q(_TYPES[c])} AS dtype, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST({len(_COLS)} AS INTEGER) AS columns FROM clean"
    for c in _COLS)

DESCRIBE_NUMERIC_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM clean"
    for c in NUMERIC_COLUMNS)


def _ts(e: str) -> str:
    return f"make_timestamp(CAST(floor({e}) AS BIGINT))"


DESCRIBE_TIMESTAMPS_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"{_ts(f'sum(epoch_us({c}))::HUGEINT // count({c})')} AS mean, "
    f"min({c}) AS min, {_ts(f'quantile_cont(epoch_us({c}), 0.25)')} AS p25, "
    f"{_ts(f'quantile_cont(epoch_us({c}), 0.5)')} AS p50, "
    f"{_ts(f'quantile_cont(epoch_us({c}), 0.75)')} AS p75, max({c}) AS max FROM clean"
    for c in TIMESTAMP_COLUMNS)

DESCRIBE_CATEGORICAL_SQL = CLEANING_CTES + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, "
    f"CAST((SELECT count({c}) FROM clean) AS BIGINT) AS count, "
    f"CAST((SELECT count(DISTINCT {c}) FROM clean) AS BIGINT) AS unique, "
    f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM clean WHERE {c} IS NOT NULL GROUP BY 1) "
    f"ORDER BY n DESC, v ASC LIMIT 1) AS top, "
    f"(SELECT CAST(max(n) AS BIGINT) FROM (SELECT count(*) AS n FROM clean WHERE {c} IS NOT NULL "
    f"GROUP BY {c})) AS freq"
    for c in TEXT_COLUMNS)

QUANTILE_P99_SQL = CLEANING_CTES + """
SELECT quantile_cont(usd_goal_real, 0.99) AS usd_goal_real_p99,
       quantile_cont(backers, 0.99) AS backers_p99 FROM clean
"""

CLIP_UPPER_SQL = CLEANING_CTES + """
, caps AS (SELECT quantile_cont(usd_goal_real, 0.99) AS g, quantile_cont(backers, 0.99) AS b FROM clean)
SELECT id, CASE WHEN usd_goal_real > g THEN g ELSE usd_goal_real END AS usd_goal_real_clipped,
       CASE WHEN backers > b THEN b ELSE backers END AS backers_clipped
FROM clean, caps
"""


def _hist(feature: str, col: str) -> str:
    return f"""
SELECT {_q(feature)} AS feature, CAST(i AS INTEGER) AS bin, lo + i * w AS lower,
       CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * w END AS upper,
       CAST((SELECT count(*) FROM clipped c WHERE c.{col} >= lo + i * w
             AND (c.{col} < lo + (i + 1) * w OR (i = 49 AND c.{col} <= hi))) AS BIGINT) AS count
FROM (SELECT lo, hi, (hi - lo) / 50 AS w FROM (
        SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo,
               CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi
        FROM clipped) WHERE lo IS NOT NULL), range(50) t(i)
"""


CLIPPED_HISTOGRAMS_SQL = CLIP_UPPER_SQL.replace(
    "\nSELECT id, CASE", "\n, clipped AS (SELECT id, CASE", 1).rstrip() + ")\n" + (
    _hist("usd_goal_real", "usd_goal_real_clipped") + "UNION ALL" + _hist("backers", "backers_clipped"))
