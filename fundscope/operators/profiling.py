"""Profiles of the cleaned table: nulls, types, summaries, quantiles, histograms.

Every profile is computed in as few passes as possible: one aggregate over
all columns at once (a shared scan), turned into one row per column with
``unpivot`` or ``explode``.  Column metadata (position, type, description)
comes from the schema as literal expressions, so no join is needed.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundscope.operators.quantiles import column_ranges, exact_quantiles
from fundscope.schema import (
    COLUMN_DESCRIPTIONS, DEFAULT_DESCRIPTION, NUMERIC_COLUMNS, TEXT_COLUMNS, TIMESTAMP_COLUMNS,
)

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
DESCRIBE_NUMERIC_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                           "p25 double, p50 double, p75 double, max double")
DESCRIBE_TIMESTAMPS_SCHEMA = ("column_name string, count bigint, mean timestamp_ntz, min timestamp_ntz, "
                              "p25 timestamp_ntz, p50 timestamp_ntz, p75 timestamp_ntz, max timestamp_ntz")


def _lit_map(pairs: dict) -> Column:
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def describe_column(name: Column) -> Column:
    """Description of a column by lower-cased name, or the common default text."""
    return F.coalesce(F.try_element_at(_lit_map(COLUMN_DESCRIPTIONS), F.lower(name)),
                      F.lit(DEFAULT_DESCRIPTION))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, every column listed, zeros included, in table order."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.unpivot([], df.columns, "column_name", "null_count")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns that have nulls, most nulls first."""
    return (null_counts(df).where(F.col("null_count") > 0)
            .orderBy(F.desc("null_count"), F.asc("column_name")))


def _column_profile(df: DataFrame) -> DataFrame:
    """column_name, position, dtype and non_null for every column, one pass."""
    names = df.columns
    agg = df.agg(*[F.count(c).alias(c) for c in names])
    long = agg.unpivot([], names, "column_name", "non_null")
    dtypes = _lit_map({f.name: f.dataType.simpleString() for f in df.schema.fields})
    positions = _lit_map({c: i for i, c in enumerate(names)})
    return long.select(
        F.try_element_at(positions, F.col("column_name")).cast("int").alias("position"),
        "column_name",
        F.try_element_at(dtypes, F.col("column_name")).alias("dtype"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )


def data_dictionary(df: DataFrame) -> DataFrame:
    """Position, Spark SQL type, non-null count and description of each column."""
    return (_column_profile(df)
            .withColumn("description", describe_column(F.col("column_name")))
            .orderBy("position"))


def table_info(df: DataFrame) -> DataFrame:
    """Per column its type and non-null count, with the table's row and column counts."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(c) for c in names])
    long = agg.unpivot(["__rows"], names, "column_name", "non_null")
    dtypes = _lit_map({f.name: f.dataType.simpleString() for f in df.schema.fields})
    positions = _lit_map({c: i for i, c in enumerate(names)})
    return long.select(
        "column_name",
        F.try_element_at(dtypes, F.col("column_name")).alias("dtype"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.lit(len(names)).cast("int").alias("columns"),
    ).orderBy(F.try_element_at(positions, F.col("column_name")))


def _numeric_projection(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as doubles, kept for the few passes an exact quantile needs."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column.

    Quartiles are exact with linear interpolation between neighbours (value at
    position q * (n - 1)), found by ``exact_quantiles`` so they stay exact and
    bounded in memory at any size; NULLs are ignored and an empty column gives
    NULLs.  The result is one small row per column.
    """
    columns = [c for c in (columns or NUMERIC_COLUMNS) if c in df.columns]
    data = _numeric_projection(df, columns)
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    stats = data.agg(*aggs).first().asDict()
    qs = exact_quantiles(data, columns, [0.25, 0.5, 0.75], stats=stats)
    data.unpersist()
    rows = [(c, stats[f"{c}__n"], stats[f"{c}__mean"], stats[f"{c}__std"], stats[f"{c}__min"],
             qs[(c, 0.25)], qs[(c, 0.5)], qs[(c, 0.75)], stats[f"{c}__max"]) for c in columns]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_NUMERIC_SCHEMA)


def describe_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, min, exact quartiles and max of each time column, on epoch microseconds.

    The mean is an exact decimal sum divided with floor; quartiles are the
    interpolated values rounded down to whole microseconds.
    """
    columns = [c for c in (columns or TIMESTAMP_COLUMNS) if c in df.columns]
    micros = df.select(*[
        F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, `{c}`)").alias(c) for c in columns]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    aggs = []
    for c in columns:
        x = F.col(c)
        total = F.sum(x.cast("decimal(38,0)"))
        n = F.count(x)
        aggs += [n.alias(f"{c}__n"),
                 F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("bigint")).cast("double").alias(f"{c}__mean"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    stats = micros.agg(*aggs).first().asDict()
    qs = exact_quantiles(micros, columns, [0.25, 0.5, 0.75], stats=stats)
    micros.unpersist()
    floor = lambda v: None if v is None else math.floor(v)
    rows = [(c, stats[f"{c}__n"], *map(floor, (stats[f"{c}__mean"], stats[f"{c}__min"], qs[(c, 0.25)], qs[(c, 0.5)],
                                               qs[(c, 0.75)], stats[f"{c}__max"]))) for c in columns]
    # Dates before year 1 exist in Spark but not in Python, so Spark builds the timestamps.
    target = StructType.fromDDL(DESCRIBE_TIMESTAMPS_SCHEMA)
    made = df.sparkSession.createDataFrame(rows, DESCRIBE_TIMESTAMPS_SCHEMA.replace("timestamp_ntz", "bigint"))
    return made.select(*[F.expr(f"timestampadd(MICROSECOND, `{f.name}`, {EPOCH})").alias(f.name)
                         if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name) for f in target])


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, distinct values, most frequent value and its frequency per text column.

    The columns are stacked into (column_name, value) and tallied with one
    grouped count (combined map-side, so a hot value is cheap); ties for the
    most frequent value go to the smallest value in code-point order.
    """
    columns = [c for c in (columns or TEXT_COLUMNS) if c in df.columns]
    stacked = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
               .unpivot([], columns, "column_name", "value")
               .where(F.col("value").isNotNull()))
    tallies = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = tallies.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)],
                                            "position int, column_name string")
    return (F.broadcast(names).join(per_column, "column_name", "left")
            .select("column_name",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    "top", "freq", "position")
            .orderBy("position").drop("position"))


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per text column, one pass."""
    columns = [c for c in (columns or TEXT_COLUMNS) if c in df.columns]
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return (agg.unpivot([], columns, "column_name", "approx_unique")
            .select("column_name", F.col("approx_unique").cast("bigint")))


def quantile_p99(df: DataFrame, columns: tuple[str, ...] = ("usd_goal_real", "backers"),
                 q: float = 0.99) -> DataFrame:
    """The exact q-quantile (linear interpolation) of each column, one row."""
    data = _numeric_projection(df, list(columns))
    qs = exact_quantiles(data, list(columns), [q])
    data.unpersist()
    schema = ", ".join(f"{c}_p99 double" for c in columns)
    return df.sparkSession.createDataFrame([tuple(qs[(c, q)] for c in columns)], schema)


def approx_quantiles(df: DataFrame, columns: tuple[str, ...] = ("usd_goal_real", "backers"),
                     accuracy: int = 10000) -> DataFrame:
    """Quartiles and p99 from a bounded-memory sketch; each is an actual column value.

    The rank error is at most n / accuracy, so the default stays well within
    one percent of the exact rank at any table size.
    """
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.99)])
    stats = [F.struct(F.lit(c).alias("column_name"),
                      F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias("q"))
             for c in columns]
    row = df.agg(F.array(*stats).alias("s")).select(F.explode("s").alias("s"))
    return row.select(F.col("s.column_name").alias("column_name"),
                      *[F.col("s.q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))])


def caps_and_bounds(df: DataFrame, columns: tuple[str, ...], q: float = 0.99) -> dict:
    """The exact q-quantile cap and the minimum of each column.

    After capping, a column's values lie between its minimum and its cap, so
    the histogram range needs no further pass.
    """
    data = _numeric_projection(df, list(columns))
    caps = _caps_of(data, columns, q)
    data.unpersist()
    return caps


def _caps_of(data: DataFrame, columns: tuple[str, ...], q: float) -> dict:
    stats = column_ranges(data, list(columns))
    qs = exact_quantiles(data, list(columns), [q], stats=stats)
    return {c: (qs[(c, q)], stats[f"{c}__min"]) for c in columns}


def _capped(c: str, cap) -> Column:
    x = F.col(c).cast("double")
    return x if cap is None else F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)


def clip_upper(df: DataFrame, columns: tuple[str, ...] = ("usd_goal_real", "backers"),
               q: float = 0.99, key: str = "id") -> DataFrame:
    """Cap each column at its q-quantile; NULLs stay NULL and no row is dropped.

    The caps are numbers from one aggregate, applied as literals, so the
    row-level pass is a plain projection.
    """
    caps = caps_and_bounds(df, columns, q)
    out = [F.col(key)] if key in df.columns else []
    return df.select(*out, *[_capped(c, caps[c][0]).alias(f"{c}_clipped") for c in columns])


def _edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def _bin_of(x: Column, lo: float, hi: float, width: float, bins: int) -> Column:
    """Bin index of x; membership is checked against the reported edges."""
    def lower(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(width)

    def upper(b: Column) -> Column:
        return F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1).cast("double") * F.lit(width))

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when(x < lower(guess), guess - 1).otherwise(guess)
    return F.when(x.isNotNull(), F.when((down < bins - 1) & (x >= upper(down)), down + 1).otherwise(down))


def clipped_histograms(df: DataFrame, columns: tuple[str, ...] = ("usd_goal_real", "backers"),
                       bins: int = 50, q: float = 0.99) -> DataFrame:
    """Equal-width histograms of the capped columns, one row per feature and bin.

    Empty bins are kept, the last bin is closed, and a constant column gets
    the range widened by 0.5 on each side.  One aggregate finds caps and
    ranges; one grouped count over (feature, bin) fills every histogram.
    """
    spark = df.sparkSession
    df = _numeric_projection(df, list(columns))
    caps = _caps_of(df, columns, q)
    features = [(c, *_edges(caps[c][1], caps[c][0], bins)) for c in columns if caps[c][1] is not None]
    schema = "feature string, bin int, lower double, upper double, count bigint"
    if not features:
        df.unpersist()
        return spark.createDataFrame([], schema)
    pairs = [F.struct(F.lit(i).alias("f"), _bin_of(_capped(c, caps[c][0]), lo, hi, w, bins).alias("b"))
             for i, (c, lo, hi, w) in enumerate(features)]
    counts = (df.select(F.explode(F.array(*pairs)).alias("p")).where(F.col("p.b").isNotNull())
              .groupBy(F.col("p.f").alias("f"), F.col("p.b").alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    names = F.array(*[F.lit(c) for c, *_ in features])
    los = F.array(*[F.lit(lo) for _, lo, _, _ in features])
    his = F.array(*[F.lit(hi) for _, _, hi, _ in features])
    widths = F.array(*[F.lit(w) for *_, w in features])
    grid = spark.range(bins * len(features)).select(
        (F.col("id") / bins).cast("int").alias("f"), (F.col("id") % bins).cast("int").alias("bin"))
    i = F.col("f") + 1
    b = F.col("bin")
    lower = F.element_at(los, i) + b.cast("double") * F.element_at(widths, i)
    upper = F.when(b == bins - 1, F.element_at(his, i)).otherwise(
        F.element_at(los, i) + (b + 1).cast("double") * F.element_at(widths, i))
    result = (grid.join(F.broadcast(counts), ["f", "bin"], "left")
              .select(F.element_at(names, i).alias("feature"), b, lower.alias("lower"), upper.alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
              .orderBy("feature", "bin")).collect()
    df.unpersist()
    return spark.createDataFrame(result, schema)
