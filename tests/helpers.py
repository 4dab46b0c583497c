"""Helpers for building small export frames and comparing results."""

from __future__ import annotations

import math

import duckdb

from fundscope.schema import SHARED_COLUMNS

LAYOUT_2018 = SHARED_COLUMNS + ["usd_pledged_real", "usd_goal_real"]


def norm(v, digits: int = 10):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def duck_over(tables_dir: str):
    con = duckdb.connect()
    for t in ("export_2016", "export_2018"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def export_row(**values) -> dict:
    """A text row of an export with sensible in-scope defaults, overridden by ``values``.

    The campaign values are made up for the tests.
    """
    row = {
        "id": "1", "name": "Lamp", "category": "Design", "main_category": "Design",
        "currency": "USD", "deadline": "2015-10-09 11:36:00", "goal": "1000",
        "launched": "2015-09-09 11:36:00", "pledged": "50", "state": "successful",
        "backers": "3", "country": "US", "usd_pledged": "50",
    }
    row.update(values)
    return row


def frame(spark, rows: list[dict], columns: list[str] | None = None):
    """A DataFrame of text columns from dict rows (missing keys are NULL)."""
    columns = columns or list(rows[0].keys())
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)
