"""Model rows, category codes, the seeded hold-out split and standardization.

The split depends only on a seed and each row's own id (a hash), never on
partitioning or row order, so a re-run on any cluster gives the same split.
Standardization parameters are fitted on the training rows with one
aggregate and applied as literals to both sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import SUCCESS_STATE

DEFAULT_FEATURES = ("usd_goal_real", "backers", "main_category")
CATEGORY_CODE = "main_category_code"


def model_input(projects: DataFrame, features: tuple[str, ...] = DEFAULT_FEATURES) -> DataFrame:
    """Rows with every feature present, the features unchanged and a 0/1 label.

    ``backers`` is only known once a campaign has ended, so it leaks the
    outcome; it is a default feature because the analysis uses it, and the
    feature list is a parameter.
    """
    use = [c for c in features if c in projects.columns]
    label = F.when(F.col("state") == SUCCESS_STATE, 1.0).otherwise(0.0).alias("label")
    return projects.dropna(subset=use).select("id", *use, label)


def fit_category_encoder(rows: DataFrame, column: str = "main_category") -> StringIndexerModel:
    """Codes 0..k-1 for the category values in ascending code-point order.

    The vocabulary (the distinct values, as any indexer collects them) is
    sorted by code point; Spark's own alphabetical order compares UTF-16
    units, which differs for characters beyond U+FFFF.
    """
    labels = sorted(r[0] for r in rows.select(column).distinct().collect() if r[0] is not None)
    return StringIndexerModel.from_labels(labels, inputCol=column, outputCol=CATEGORY_CODE,
                                          handleInvalid="error")


def encode_categories(rows: DataFrame, encoder: StringIndexerModel) -> DataFrame:
    """Add the integer category code as a plain number.

    The indexer marks its output as nominal, which tree learners would treat
    as a categorical split; the analysis treats the code as an ordinary
    number, so that metadata is removed.
    """
    coded = encoder.transform(rows)
    return coded.withColumn(CATEGORY_CODE, F.col(CATEGORY_CODE).cast("double")) \
        .withMetadata(CATEGORY_CODE, {})


def label_encoding(rows: DataFrame, column: str = "main_category") -> DataFrame:
    """One row per distinct category with its 0-based code, fitted on all model rows."""
    encoder = fit_category_encoder(rows, column)
    distinct = rows.select(column).distinct()
    return (encoder.transform(distinct)
            .select(column, F.col(CATEGORY_CODE).cast("int").alias("code"))
            .orderBy("code"))


def split_hash(key: Column, seed: int) -> Column:
    """A number in 0..99 from the seed and the key's text (NULL keys hash their empty text)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100))


def train_test_split(rows: DataFrame, seed: int = 42, test_percent: int = 25,
                     key: str = "id") -> DataFrame:
    """``is_test`` per row: the row's hash falls below the test share; labels play no part."""
    return rows.withColumn("is_test", split_hash(F.col(key), seed) < test_percent)


def stratified_split(rows: DataFrame, seed: int = 42, every: int = 4, blocks: int = 4096) -> DataFrame:
    """``is_test`` for exactly one in ``every`` rows of each label, in an order drawn from seed and id.

    Rows are ranked inside blocks of the hash order, and the sizes of the
    blocks before give the rank in the whole label, so no task sorts a label.
    """
    order = F.xxhash64(F.lit(seed), "id")
    dealt = rows.withColumn("__order", order).withColumn("__block", F.pmod(order, F.lit(blocks)))
    sizes = dealt.groupBy("label", "__block").count()
    before = sizes.select("label", "__block", (F.sum("count").over(
        Window.partitionBy("label").orderBy("__block")) - F.col("count")).alias("__before"))
    own = F.row_number().over(Window.partitionBy("label", "__block").orderBy("__order", "id"))
    return (dealt.withColumn("__own", own).join(before, ["label", "__block"])
            .withColumn("is_test", (F.col("__before") + F.col("__own")) % every == 0)
            .select(*rows.columns, "is_test"))


@dataclass(frozen=True)
class ScalerStats:
    """Mean and scale (population std, or 1 when it is 0) per feature, and the row count."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int = 0

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(1.0 if (s is None or s == 0.0) else s for s in self.stds)

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """(x - mean) / scale for every feature, as new or replaced columns."""
        out = df
        for c, m, s in zip(self.features, self.means, self.scales):
            out = out.withColumn(c + suffix, (F.col(c) - F.lit(m)) / F.lit(s))
        return out


def scaler_stats_frame(train: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """feature, mean, population std and scale over the training rows, one aggregate."""
    stats = [F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                      F.stddev_pop(c).alias("std")) for c in features]
    row = train.agg(F.array(*stats).alias("s")).select(F.explode("s").alias("s"))
    std = F.col("s.std")
    return row.select(F.col("s.feature").alias("feature"), F.col("s.mean").alias("mean"),
                      std.alias("std"),
                      F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std).alias("scale"))


def fit_scaler(train: DataFrame, features: tuple[str, ...]) -> ScalerStats:
    """Standardization parameters as numbers (model statistics for the Spark driver), one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = train.agg(*aggs).first()
    return ScalerStats(tuple(features), tuple(row[f"{c}__mean"] for c in features),
                       tuple(row[f"{c}__std"] for c in features), row["__rows"])
