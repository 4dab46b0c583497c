"""Exact quantiles with linear interpolation, at any table size.

The q-quantile of n sorted values is the value at 0-based position
q * (n - 1), interpolated between its two neighbours.  Ranks are found by
distributed selection, in the same way at every size: each round splits every
open value range into equal-width buckets and counts rows per range and bucket
(combined map-side, so only bucket counts are shuffled); the bucket that holds a
rank becomes its new range, until it holds one value.

All columns and quantiles advance together, one pass per round, and ranks in one
range share its histogram, so the first round counts each value once however many
quantiles are wanted.  The ends of a range are values of the column and fall into
different buckets, so every round narrows it, for extreme values too.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _Range(NamedTuple):
    column: str
    lo: float                   # smallest value in the range
    hi: float                   # largest value in the range
    below: int                  # rows with a value below the range


def finite(column: str) -> Column:
    """The column as a double; NaN and infinities become NULL."""
    x = F.col(column).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def _positions(n: int, q: float) -> tuple[int, int, float]:
    pos = q * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def column_ranges(df: DataFrame, columns: list[str]) -> dict:
    """{column__n, column__min, column__max} of every column, from one aggregate."""
    aggs = []
    for c in columns:
        x = finite(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    return df.agg(*aggs).first().asDict()


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], buckets: int = 4096,
                    stats: dict | None = None) -> dict:
    """{(column, q): value} for every column and probability; NULLs ignored, NULL when empty.

    ``stats`` may pass the counts and ranges of ``column_ranges`` when the
    caller has them already, saving a pass.  NaN and infinities count as NULL.
    """
    stats = stats or column_ranges(df, columns)
    open_ = {}
    for c in columns:
        if n := stats[f"{c}__n"]:
            open_[_Range(c, stats[f"{c}__min"], stats[f"{c}__max"], 0)] = {r for p in probs for r in _positions(n, p)[:2]}
    values = select_ranks(df, open_, buckets)
    out: dict = {}
    for c in columns:
        for p in probs:
            if not stats[f"{c}__n"]:
                out[c, p] = None
                continue
            low, high, frac = _positions(stats[f"{c}__n"], p)
            a, b = values[c, low], values[c, high]
            # The plain difference of two extreme values can overflow.
            out[c, p] = a + (b - a) * frac if math.isfinite(b - a) else a * (1 - frac) + b * frac
    return out


def select_ranks(df: DataFrame, open_: dict[_Range, set[int]], buckets: int = 4096) -> dict[tuple[str, int], float]:
    """The value of every wanted rank, by column and rank, found by narrowing its range round by round."""
    values = {}
    while open_:
        for r in [r for r in open_ if r.lo == r.hi]:
            values.update({(r.column, rank): r.lo for rank in open_.pop(r)})
        open_ = _narrow(df, open_, buckets) if open_ else {}
    return values


def _bucket(x: Column, r: _Range, buckets: int) -> Column:
    """The bucket of a value in the range, growing with it; the ends of the range fall into different ones."""
    half = 1.0 if math.isfinite(r.hi - r.lo) else 0.5
    share = (x * half - r.lo * half) / F.lit(r.hi * half - r.lo * half)
    return F.least(F.floor(share * buckets).cast("int"), F.lit(buckets - 1))


def _narrow(df: DataFrame, open_: dict[_Range, set[int]], buckets: int) -> dict[_Range, set[int]]:
    """One pass: count, min and max per (range, bucket); each rank goes on in the bucket that holds it.

    Bucket numbers grow monotonically with the value, so the rows of a bucket
    are exactly those between its smallest and largest value.
    """
    ranges, pairs = list(open_), []
    for i, r in enumerate(ranges):
        x = finite(r.column)
        pairs.append(F.when(x.between(r.lo, r.hi), F.struct(F.lit(i).alias("r"), _bucket(x, r, buckets).alias("b"), x.alias("v"))))
    rows = (df.select(F.explode(F.filter(F.array(*pairs), lambda s: s.isNotNull())).alias("p"))
            .groupBy(F.col("p.r").alias("r"), F.col("p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("p.v").alias("lo"), F.max("p.v").alias("hi"))
            .collect())
    held = defaultdict(list)
    for row in rows:
        held[row["r"]].append((row["b"], row["n"], row["lo"], row["hi"]))
    found = defaultdict(set)
    for i, r in enumerate(ranges):
        seen, ranks = r.below, sorted(open_[r], reverse=True)
        for _, n, lo, hi in sorted(held[i]):
            while ranks and ranks[-1] < seen + n:
                found[_Range(r.column, lo, hi, seen)].add(ranks.pop())
            seen += n
    return dict(found)
