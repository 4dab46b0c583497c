"""Export tables: text rows of one snapshot each, stacked into one raw table.

An export arrives with its own header spelling and layout.  Preparing it
normalizes the column names, drops the header-less trailing columns, nulls
the missing-value tokens and tags every row with the export's year.  The
aligned USD columns are backfilled per export: when an export has no usable
``usd_goal_real`` (absent, or NULL in every row) it takes ``goal`` on its
USD rows, and ``usd_pledged_real`` likewise takes ``usd_pledged``.  That
decision needs one count per aligned column over the whole export; in a
batch plan it is a scalar subquery over just those columns, evaluated once
inside the same query, so it costs no separate job and no round trip to the Spark driver.
A stream decides it up front from the export table, so the decision never
depends on which rows have arrived.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.parsing import is_dropped_name, normalize_name, null_tokens
from fundscope.schema import EXPORT_TABLES, PROJECT_COLUMNS, SCOPE_CURRENCY


@dataclass(frozen=True)
class BackfillDecision:
    """Whether an export's aligned USD columns are derived from its own figures."""

    snapshot_year: int
    goal_backfilled: bool
    pledged_backfilled: bool


def export_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize header names, drop blank/'unnamed' columns, map 'id_' to 'id'."""
    names = [normalize_name(c) for c in df.columns]
    keep = [(orig, new) for orig, new in zip(df.columns, names) if not is_dropped_name(new)]
    kept_names = [new for _, new in keep]
    if "id" not in kept_names and "id_" in kept_names:
        keep = [(orig, "id" if new == "id_" else new) for orig, new in keep]
    return df.select(*[F.col(f"`{orig}`").alias(new) for orig, new in keep])


def prepare_export(df: DataFrame, snapshot_year: int) -> DataFrame:
    """Text rows of one export with normalized names, nulled tokens and the year tag."""
    df = normalize_columns(df)
    df = df.select(*[F.col(c) if t == "string" else F.col(c).cast("string").alias(c) for c, t in df.dtypes])
    cols = [null_tokens(c).alias(c) for c in df.columns if c != "snapshot_year"]
    return df.select(*cols, F.lit(snapshot_year).cast("bigint").alias("snapshot_year"))


def decide_backfill(df: DataFrame, snapshot_year: int) -> BackfillDecision:
    """One scan of the aligned columns: are they missing or NULL everywhere?"""
    present = [c for c in ("usd_goal_real", "usd_pledged_real") if c in df.columns]
    counts = {c: 0 for c in ("usd_goal_real", "usd_pledged_real")}
    if present:
        row = df.agg(*[F.count(c).alias(c) for c in present]).first()
        counts.update({c: row[c] for c in present})
    return BackfillDecision(snapshot_year, counts["usd_goal_real"] == 0, counts["usd_pledged_real"] == 0)


def unused_condition(df: DataFrame, column: str):
    """True when the column is absent, else a scalar subquery: is it NULL in every row?"""
    if column not in df.columns:
        return True
    return df.agg((F.count(column) == 0).alias("unused")).scalar()


def apply_backfill(df: DataFrame, decision: BackfillDecision | None = None, export: DataFrame | None = None) -> DataFrame:
    """Fill the aligned USD columns from goal / usd_pledged on USD rows when decided.

    Without a decision, the condition is evaluated inside the plan over the
    whole ``export`` that ``df`` is a part of, or over ``df`` where none is given
    (a batch DataFrame in either case).
    """
    if decision is None:
        export = df if export is None else export
        goal_fill = unused_condition(export, "usd_goal_real")
        pledged_fill = unused_condition(export, "usd_pledged_real")
    else:
        goal_fill, pledged_fill = decision.goal_backfilled, decision.pledged_backfilled
    is_usd = F.upper(F.col("currency")) == SCOPE_CURRENCY if "currency" in df.columns else F.lit(False)
    null_text = F.lit(None).cast("string")
    goal_real = F.col("usd_goal_real") if "usd_goal_real" in df.columns else null_text
    pledged_real = F.col("usd_pledged_real") if "usd_pledged_real" in df.columns else null_text

    def filled(condition, source: str | None, current):
        if source is None or source not in df.columns or condition is False:
            return current
        derived = F.when(is_usd, F.col(source))
        return derived if condition is True else F.when(condition, derived).otherwise(current)

    rest = [c for c in df.columns if c not in ("usd_goal_real", "usd_pledged_real")]
    return df.select(*rest, filled(goal_fill, "goal", goal_real).alias("usd_goal_real"),
                     filled(pledged_fill, "usd_pledged", pledged_real).alias("usd_pledged_real"))


def order_columns(df: DataFrame, leading: list[str] | None = None) -> DataFrame:
    """Known columns in table order first, any other columns after them by name."""
    leading = leading or []
    known = [c for c in PROJECT_COLUMNS if c in df.columns and c not in leading]
    extra = sorted(c for c in df.columns if c not in PROJECT_COLUMNS and c not in leading)
    return df.select(*leading, *known, *extra)


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, oldest first; absent columns are NULL."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return order_columns(stacked)


def merge_exports(frames: dict[int, DataFrame]) -> tuple[DataFrame, list[BackfillDecision]]:
    """Raw text frames keyed by export year, prepared, backfilled and stacked oldest first."""
    prepared, decisions = [], []
    for year in sorted(frames):
        df = prepare_export(frames[year], year)
        decision = decide_backfill(df, year)
        prepared.append(apply_backfill(df, decision))
        decisions.append(decision)
    return union_snapshots(prepared), decisions


def load_export(spark: SparkSession, tables_dir: str, snapshot_year: int,
                table: str | None = None, states: list[str] | None = None) -> DataFrame:
    """One export table, prepared and backfilled (the decision taken inside the plan).

    ``states`` keeps only rows in one of these states, exactly as exported.  They
    are compared with the stored column, before missing-value tokens are
    replaced, so that the scan can skip whole row groups.
    """
    table = table or EXPORT_TABLES[snapshot_year]
    raw = spark.read.parquet(export_path(tables_dir, table))
    export = prepare_export(raw, snapshot_year)
    stored = [c for c in raw.columns if normalize_name(c) == "state"]
    if states is None or len(stored) != 1:
        return apply_backfill(export)
    return apply_backfill(prepare_export(raw.where(raw[stored[0]].isin(states)), snapshot_year), export=export)


def load_exports(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2016, 2018),
                 states: list[str] | None = None) -> DataFrame:
    """Both exports stacked by name, tagged with their year, before any cleaning."""
    return union_snapshots([load_export(spark, tables_dir, y, states=states) for y in sorted(years)])


def load_all_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged raw table: every export row as text, aligned USD columns backfilled."""
    return load_exports(spark, tables_dir)


def backfill_flags(df: DataFrame, snapshot_year: int) -> DataFrame:
    """The backfill decision of one prepared export as a one-row aggregate."""
    def unused(c: str):
        return F.count(c) == 0 if c in df.columns else F.lit(True)
    return df.agg(
        F.lit(snapshot_year).cast("bigint").alias("snapshot_year"),
        unused("usd_goal_real").alias("goal_backfilled"),
        unused("usd_pledged_real").alias("pledged_backfilled"),
    )


def usd_backfill_decisions(spark: SparkSession, tables_dir: str,
                           years: tuple[int, ...] = (2016, 2018)) -> DataFrame:
    """One row per export: were its aligned USD goal and pledge backfilled?"""
    flags = []
    for year in sorted(years):
        raw = spark.read.parquet(export_path(tables_dir, EXPORT_TABLES[year]))
        flags.append(backfill_flags(prepare_export(raw, year), year))
    return reduce(DataFrame.unionByName, flags)
