"""Cleaning operators: exact dedupe, typing, scope filters, one row per id.

Every function is ``DataFrame -> DataFrame`` and builds on the column names it
finds: a step whose column is absent is skipped, and unknown columns pass
through untouched (as text).

Order matters and follows the cleaning job: exact repeats are removed on the
raw text (so ``1`` and ``1.0`` stay distinct), then values are typed, then
the scope filters run, and only then one row per campaign id is kept.  The
per-id step therefore sees in-scope rows only: an id whose newer row is out
of scope keeps its older row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.parsing import TIMESTAMP_PATTERN, to_double, to_id, to_timestamp_ntz
from fundscope.operators.notes import cleaning_notes_frame
from fundscope.operators.reports import snapshot_summary
from fundscope.schema import (
    DOUBLE_COLUMNS, FINISHED_STATES, PROJECT_COLUMNS, SCOPE_COUNTRY, SCOPE_CURRENCY,
    TIMESTAMP_COLUMNS,
)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep each set of rows equal in every column (NULL equal to NULL) once."""
    return df.dropDuplicates()


def row_key(columns: list[str]) -> Column:
    """32-byte digest of a text row; NULL and empty text stay distinct."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def exact_duplicate_count(df: DataFrame) -> DataFrame:
    """rows_in and duplicates_removed (rows_in minus distinct rows), one row.

    Only 32-byte keys of the rows are shuffled, and a map-side partial aggregate
    tallies them first, so a row repeated a billion times collapses before.
    """
    groups = df.groupBy(row_key(df.columns).alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
    )


def type_columns(df: DataFrame, timestamp_pattern: str = TIMESTAMP_PATTERN) -> DataFrame:
    """Timestamps, doubles and the bigint id from text; other columns unchanged."""
    cols = []
    for c in df.columns:
        if c == "id":
            cols.append(to_id(c).alias(c))
        elif c in TIMESTAMP_COLUMNS:
            cols.append(to_timestamp_ntz(c, timestamp_pattern).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(to_double(c).alias(c))
        elif c == "snapshot_year":
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def scope_predicate(columns: list[str], country: str = SCOPE_COUNTRY,
                    currency: str = SCOPE_CURRENCY,
                    states: list[str] | None = None):
    """The scope condition over typed rows: finished, in country and currency, positive goal.

    State is compared before any trimming or case change, and country and
    currency are upper-cased but not trimmed, so ' US' and 'Successful' fall
    out of scope while 'us' stays in.
    """
    states = states or FINISHED_STATES
    cond = F.lit(True)
    if "state" in columns:
        cond = cond & F.col("state").isin(*states)
    if "country" in columns:
        cond = cond & (F.upper(F.col("country")) == country)
    if "currency" in columns:
        cond = cond & (F.upper(F.col("currency")) == currency)
    if "usd_goal_real" in columns:
        cond = cond & (F.col("usd_goal_real") > 0)
    return cond


def scope_filter(df: DataFrame, country: str = SCOPE_COUNTRY, currency: str = SCOPE_CURRENCY,
                 states: list[str] | None = None, normalize_state_first: bool = False) -> DataFrame:
    """Rows in scope, with state normalized and a missing aligned pledge set to 0.

    By default the state is compared as exported, so 'Successful' and
    ' failed' fall out; ``normalize_state_first`` trims and lower-cases it
    before the comparison instead.
    """
    if normalize_state_first and "state" in df.columns:
        df = df.withColumn("state", F.lower(F.trim(F.col("state"))))
    out = df.where(scope_predicate(df.columns, country, currency, states))
    if "state" in out.columns:
        out = out.withColumn("state", F.lower(F.trim(F.col("state"))))
    if "usd_pledged_real" in out.columns:
        out = out.withColumn("usd_pledged_real", F.coalesce(F.col("usd_pledged_real"), F.lit(0.0)))
    return out


def keep_latest_snapshot(df: DataFrame) -> DataFrame:
    """One row per id: the latest snapshot_year wins.

    Ties on (id, year) go to the row with the smallest remaining values in
    column order, NULL first, so the winner never depends on partitioning.
    All NULL ids form one group.  This is a plain grouped ``min`` over a
    struct whose first field is the negated year: the partial aggregate keeps
    one candidate per id in each map task, so an id holding a third of all
    rows costs no more shuffle than any other.
    """
    if "id" not in df.columns or "snapshot_year" not in df.columns:
        return df
    rest = [c for c in df.columns if c not in ("id", "snapshot_year")]
    ranked = F.struct((-F.col("snapshot_year")).alias("neg_year"), *[F.col(c) for c in rest])
    best = df.groupBy("id").agg(F.min(ranked).alias("best"))
    return best.select(
        "id", *[F.col("best")[c].alias(c) for c in rest],
        (-F.col("best")["neg_year"]).alias("snapshot_year"),
    ).select(*[c for c in df.columns])


def project_columns(df: DataFrame) -> DataFrame:
    """Cleaned columns in table order, then any extra columns by name."""
    known = [c for c in PROJECT_COLUMNS if c in df.columns]
    extra = sorted(c for c in df.columns if c not in PROJECT_COLUMNS)
    return df.select(*known, *extra)


def typed_raw(raw: DataFrame) -> DataFrame:
    """Merged export rows with exact repeats removed, then typed."""
    return project_columns(type_columns(drop_exact_duplicates(raw)))


def scoped(raw: DataFrame, **scope) -> DataFrame:
    """In-scope typed rows before one-row-per-id deduplication."""
    return scope_filter(typed_raw(raw), **scope)


@dataclass
class CleanResult:
    """The cleaned table with the audit record and per-year summary of the same run."""

    projects: DataFrame
    notes: DataFrame
    summary: DataFrame


def clean_with_notes(raw: DataFrame, *, dedupe_across_snapshots: bool = True, **scope) -> CleanResult:
    """The cleaned table, its cleaning notes and the per-year summary before per-id dedupe."""
    projects = clean(raw, dedupe_across_snapshots=dedupe_across_snapshots, **scope)
    summary = snapshot_summary(scoped(raw, **scope))
    notes = cleaning_notes_frame(exact_duplicate_count(raw), summary, projects)
    return CleanResult(projects, notes, summary)


def clean(raw: DataFrame, *, dedupe_across_snapshots: bool = True, **scope) -> DataFrame:
    """The cleaned campaign table from the merged raw rows.

    Exact repeats produce identical typed rows and the per-id step keeps one
    of them anyway, so the cleaned rows skip the exact-dedupe shuffle; the
    per-year summary and the duplicate tally do remove them.
    """
    if not dedupe_across_snapshots:
        return scoped(raw, **scope)
    return project_columns(keep_latest_snapshot(scope_filter(type_columns(raw), **scope)))
