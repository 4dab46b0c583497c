"""A random forest whose training work is bounded, however many rows there are.

Trees split a feature only between value ranges, ``max_bins`` at most.  Rows whose
features lie in the same ranges form a cell: they take the same way through every
tree.  Spark counts the rows of each cell and label once, and trees grow on these
counts.  A bootstrap sample draws each row a Poisson(1) number of times, so it draws
n rows of one cell and label a Poisson(n) number of times; that is what each tree does.

Trees are independent, so Spark deals them to tasks.  Scoring looks each occurring
cell up in every tree and joins the mean to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODES = "tree int, node int, feature int, last_left int, child int, chance double, gain double"
# Chances are added up as whole multiples of this, so their sum depends on no order.
UNIT = 2.0 ** -48


@dataclass
class RandomForest:
    """Grown trees as rows of ``nodes``, and the bounds between the value ranges of each feature.

    A node sends cells up to range ``last_left`` of its ``feature`` to node ``child``
    and the others to the one after; leaves have feature -1.  ``chance`` is the share
    of label 1, ``gain`` the node's share of its tree's whole decrease in impurity.
    """

    nodes: DataFrame
    bounds: dict[str, list[float]]
    num_trees: int


def range_bounds(rows: DataFrame, columns: tuple[str, ...], max_bins: int) -> dict[str, list[float]]:
    """The values at which each column's ranges begin, but for the first range.

    A column of up to ``max_bins`` values has a range for each; others are cut at
    quantiles, and a value that fills several quantiles gets a range of its own.
    """
    distinct = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    quantiles = rows.approxQuantile(list(columns), [k / max_bins for k in range(1, max_bins)], 0.1 / max_bins)
    bounds = {}
    for c, cuts in zip(columns, quantiles, strict=True):
        values = []
        if distinct[c] < 2 * max_bins:
            values = sorted(r[0] for r in rows.select(F.col(c).cast("double")).distinct().limit(max_bins + 1).collect())
        if 0 < len(values) <= max_bins:
            found = set(values[1:])
        else:
            found = set(cuts) | {math.nextafter(a, math.inf) for a, b in zip(cuts, cuts[1:]) if a == b}
        bounds[c] = sorted(b for b in found if math.isfinite(b)) or [0.0]
    return bounds


def with_ranges(rows: DataFrame, bounds: dict[str, list[float]]) -> tuple[DataFrame, list[str]]:
    """The rows with the number of each feature's value range, and the names of these columns."""
    names = [f"{c}__range" for c in bounds]
    found = Bucketizer(splitsArray=[[-math.inf, *b, math.inf] for b in bounds.values()],
                       inputCols=list(bounds), outputCols=names).transform(rows)
    return found.withColumns({c: F.col(c).cast("int") for c in names}), names


def count_cells(train: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Each occurring cell of value ranges with its rows of label 0 (``zeros``) and 1 (``ones``)."""
    ranged, names = with_ranges(train, bounds)
    return ranged.groupBy(*names).agg(F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))


def _per_tree(cells: DataFrame, num_trees: int) -> DataFrame:
    """All cells for every tree, each tree in one task."""
    return cells.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))).repartition(num_trees, "tree")


def grow_tree(ranges: np.ndarray, counts: np.ndarray, rng: np.random.Generator, max_depth: int, tried: int) -> dict[str, np.ndarray]:
    """The nodes of one Gini tree, level by level; each node tries ``tried`` features drawn at random.

    ``ranges`` has a row for each feature and ``counts`` one for each label, both with a column for each cell.
    """
    bins, levels, first, width = int(ranges.max()) + 1, [], 0, 1
    at = np.zeros(ranges.shape[1], np.int64)
    impurity = lambda n: 2 * n[0] * n[1] / np.maximum(n[0] + n[1], 1)
    for depth in range(max_depth + 1):
        cell = np.arange(len(at))
        total = np.stack([np.bincount(at, n, width) for n in counts])
        gain, feature, last = np.zeros(width), np.full(width, -1), np.zeros(width, np.int64)
        drawn = rng.permuted(np.tile(np.arange(len(ranges)), (width, 1)), axis=1)[:, :tried if depth < max_depth else 0]
        for candidate in drawn.T:
            key = at * bins + ranges[candidate[at], cell]
            left = np.stack([np.bincount(key, n, width * bins).reshape(width, bins) for n in counts]).cumsum(axis=2)
            gains = impurity(total)[:, None] - impurity(left) - impurity(total[:, :, None] - left)
            best = gains.argmax(axis=1)
            most = gains[np.arange(width), best]
            better = most > np.maximum(gain, 1e-12 * total.sum(axis=0))
            gain[better], feature[better], last[better] = most[better], candidate[better], best[better]
        inner = feature >= 0
        child = 2 * (np.cumsum(inner) - 1)
        levels.append({"feature": feature, "last_left": last, "child": np.where(inner, first + width + child, -1),
                       "chance": total[1] / total.sum(axis=0), "gain": gain})
        if not inner.any():
            break
        right = ranges[feature[at], cell] > last[at]
        stays = inner[at]
        at, ranges, counts = (child[at] + right)[stays], ranges[:, stays], counts[:, stays]
        first, width = first + width, 2 * int(inner.sum())
    nodes = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    nodes["gain"] /= nodes["gain"].sum() or 1.0
    return nodes


def find_chances(nodes: dict[str, np.ndarray], ranges: np.ndarray) -> np.ndarray:
    """Each cell's share of label 1 in the leaf that it reaches."""
    at, cell = np.zeros(ranges.shape[1], np.int64), np.arange(ranges.shape[1])
    while len(cell := cell[nodes["feature"][at[cell]] >= 0]):
        node = at[cell]
        at[cell] = nodes["child"][node] + (ranges[nodes["feature"][node], cell] > nodes["last_left"][node])
    return nodes["chance"][at]


def _columns(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table.column(c).to_numpy() for c in names])


def _grower(names: list[str], max_depth: int, seed: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def grow(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        rng = np.random.default_rng([seed, tree])
        cells = cells.sort_by([(c, "ascending") for c in names])
        counts = _columns(cells, ["zeros", "ones"])
        drawn = rng.poisson(counts)
        while not drawn.any():
            drawn = rng.poisson(counts)
        used = drawn.any(axis=0)
        nodes = grow_tree(_columns(cells, names)[:, used], drawn[:, used], rng, max_depth, math.ceil(len(names) / 3))
        n = len(nodes["chance"])
        return pa.table({"tree": np.full(n, tree, np.int32), "node": np.arange(n, dtype=np.int32)} |
                        {c: v if v.dtype == float else v.astype(np.int32) for c, v in nodes.items()})
    return grow


def fit_forest(train: DataFrame, features: tuple[str, ...], num_trees: int, max_depth: int, max_bins: int, seed: int) -> RandomForest:
    """A forest of bootstrap trees; every node tries one third of the features, rounded up."""
    bounds = range_bounds(train, features, max_bins)
    cells = count_cells(train, bounds)
    grow = _grower([f"{c}__range" for c in bounds], max_depth, seed)
    nodes = _per_tree(cells, num_trees).groupBy("tree").applyInArrow(grow, NODES)
    return RandomForest(nodes.persist(StorageLevel.MEMORY_AND_DISK), bounds, num_trees)


def with_probability(rows: DataFrame, forest: RandomForest) -> DataFrame:
    """The rows with ``probability``, the share of label 1 averaged over all trees."""
    ranged, names = with_ranges(rows, forest.bounds)

    def look_up(cells: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        chance = find_chances({c: nodes.column(c).to_numpy() for c in nodes.column_names}, _columns(cells, names))
        return cells.select(names).append_column("units", pa.array(np.rint(chance / UNIT).astype(np.int64)))

    cells = _per_tree(ranged.select(*names).distinct(), forest.num_trees).groupBy("tree")
    units = cells.cogroup(forest.nodes.groupBy("tree")).applyInArrow(look_up, ", ".join(f"{c} int" for c in names) + ", units long")
    means = units.groupBy(*names).agg((F.sum("units") * UNIT / forest.num_trees).alias("probability"))
    return ranged.join(means, names).drop(*names)


def importances(forest: RandomForest) -> list[float]:
    """Each feature's mean decrease in Gini impurity over all trees; they sum to 1 unless no tree has a split."""
    found = dict(forest.nodes.where("feature >= 0").groupBy("feature").agg(F.sum("gain")).collect())
    total = sum(found.values()) or 1.0
    return [found.get(k, 0.0) / total for k in range(len(forest.bounds))]
