"""Near-duplicate documents by min-max hashing, with every link confirmed on the full shingle sets.

Each text becomes a set of word shingles.  Every random permutation of the
shingle hashes gives two signature values, the set's minimum and its maximum,
so half the hash evaluations of plain MinHash fill the same bands, and the two
extremes estimate the similarity with less variance than two minima would.
Texts that share a band are candidates.

No group is ever expanded into all its pairs:

1. Texts with equal sets are one class from the start.
2. In every band bucket each class is compared with the bucket's smallest
   member only, and the confirmed links are joined into components.
3. Bucket members outside the component of their smallest member may still be
   linked with others of the bucket.  Those strays, and they alone, are
   compared with the bucket's members, block by block, so a large group of
   copies splits over many tasks and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.components import connected_components
from fundscope.llm.shingles import mix, shingle_sets
from fundscope.llm.tables import free_name, stored, without

BANDS = 24
ROWS = 4
BLOCK = 256
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (2, BANDS * ROWS // 2), dtype=np.uint64)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key per set and band; the first half of the bands holds minima, the second maxima."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    low, high = [], []
    for factor, shift in _SEEDS.T:
        order = (every ^ shift) * (factor * np.uint64(2) + np.uint64(1))
        low.append(np.minimum.reduceat(order, starts))
        high.append(np.maximum.reduceat(order, starts))
    values = np.array(low + high).reshape(BANDS, ROWS, len(sets))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros(len(sets), np.uint64)
    for r in range(ROWS):
        keys = mix(keys ^ values[:, r]) + np.uint64(r)
    return keys.T.view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column(1), width))
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(full) if full else [])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["id", "doc", "n_shingles", "set_key", "bands"])
    return run


def similar(shared, size_a, size_b, percent: int):
    """Whether the shared part is at least ``percent`` of the union, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True)
            linked = [similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent) for a, b in sets]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return run


def _compare_blocks(width: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join the strays of one block with the members of another, fewer than there are rows."""
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), width))
        ids, stray, member = rows["id"].to_numpy(), rows["as_stray"].to_numpy(), rows["as_member"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        seen = np.zeros(len(codes) + 1, dtype=np.int64)
        links, part = [], np.arange(len(ids))
        for k in np.flatnonzero(stray):
            own = codes[starts[k]:starts[k] + sizes[k]]
            seen[own] = 1
            shared = np.add.reduceat(seen[codes], starts)
            seen[own] = 0
            near = np.flatnonzero(similar(shared, sizes, sizes[k], percent) & member & (part != part[k]))
            # One link to each part that is not yet joined here keeps all connections.
            for joined, other in zip(*np.unique(part[near], return_index=True), strict=True):
                links.append((ids[k], ids[near[other]]))
                part[part == joined] = part[k]
        return pd.DataFrame(np.array(links, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])
    return run


def _stray_links(shared: DataFrame, first: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between bucket members that the comparison with the smallest member did not settle."""
    part = first.select(F.col("node").alias("id"), "component")
    hub_part = first.select(F.col("node").alias("hub"), F.col("component").alias("group"))
    members = (shared.where("n > 2").join(part, "id", "left").join(hub_part, "hub", "left")
               .select("bucket", "id", F.coalesce("group", "hub").alias("group"),
                       (F.coalesce("component", "id") != F.coalesce("group", "hub")).alias("stray")))
    open_buckets = members.where("stray").select("bucket").distinct()
    members = stored(members.join(open_buckets, "bucket", "left_semi")
                     .groupBy("group", "id").agg(F.max("stray").alias("stray")), "near_dedup")
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_all"),
                                          F.ceil(F.count_if("stray") / BLOCK).cast("int").alias("n_stray"))
    dealt = members.join(blocks, "group").withColumn("h", F.xxhash64("id"))
    own = lambda n: F.pmod("h", F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    as_member = dealt.select("group", "id", own("n_all").alias("j"), every("n_stray").alias("i"),
                             F.lit(False).alias("s"), F.lit(True).alias("m"))
    as_stray = dealt.where("stray").select("group", "id", own("n_stray").alias("i"), every("n_all").alias("j"),
                                           F.lit(True).alias("s"), F.lit(False).alias("m"))
    tasks = (as_member.unionByName(as_stray).groupBy("group", "i", "j", "id")
             .agg(F.max("s").alias("as_stray"), F.max("m").alias("as_member")))
    return (tasks.join(texts, "id").groupBy("group", "i", "j")
            .applyInPandas(_compare_blocks(width, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with its group of near-duplicates.

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` per cent of their union.  Added columns, which replace
    any of the same name: ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether
    that is the row's own id).

    Null, empty and blank texts have an empty set and are linked with nothing.
    Texts of fewer words than ``width`` are linked when their words are equal.
    Rows that repeat an id each have their own text's group.  A row with a null
    id is linked with nothing, keeps a null ``component_id`` and is kept.  Ids
    are longs.
    """
    docs = without(docs, "n_shingles", "component_id", "kept")
    # Inside, a document goes by a hash of its id and text, so that ids may repeat.
    own_key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string")))
    texts = docs.select(own_key.alias("id"), F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("doc"))
    signed = stored(texts.where("id is not null").mapInArrow(
        _signatures(width), "id long, doc long, n_shingles long, set_key binary, bands array<long>"), "near_dedup")
    texts = texts.drop("doc")
    classes = (signed.where("set_key is not null").groupBy("set_key")
               .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("c"), F.min("doc").alias("doc")).select("set_key", "doc", "c.*"))
    classes = stored(classes, "near_dedup")

    banded = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(buckets, "bucket"), "near_dedup")
    # Only texts with a candidate travel further, so the full texts are shuffled once.
    texts = stored(texts.join(shared.select("id").distinct(), "id", "left_semi"), "near_dedup")
    sizes = classes.select("id", "n_shingles")
    pairs = (shared.where("id != hub").select("id", "hub").distinct()
             .join(sizes, "id").join(sizes.select(F.col("id").alias("hub"), F.col("n_shingles").alias("n_hub")), "hub")
             .where(100 * F.least("n_shingles", "n_hub") >= percent * F.greatest("n_shingles", "n_hub"))
             .select("id", "hub"))
    compared = (pairs.join(texts, "id")
                .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
                .select(F.col("id").alias("a"), F.col("hub").alias("b"), "text", "hub_text"))
    links = stored(compared.mapInArrow(_confirm(width, percent), "a long, b long"), "near_dedup")
    first = stored(connected_components(links), "near_dedup")
    rest = stored(_stray_links(shared, first, texts, width, percent), "near_dedup")
    parts = first if rest.isEmpty() else connected_components(links.union(rest))

    labels = (classes.join(parts.withColumnRenamed("node", "id"), "id", "left")
              .select("set_key", "doc", F.coalesce("component", "id").alias("component")))
    smallest = labels.groupBy("component").agg(F.min("doc").alias("component_id"))
    labels = labels.join(smallest, "component").select("set_key", "component_id")
    own, key, row_key = (free_name(docs, name) for name in ("n_found", "key_found", "row_key"))
    found = signed.join(labels, "set_key", "left").select(
        F.col("id").alias(key), F.col("n_shingles").alias(own), F.coalesce("component_id", "doc").alias("component_id")).distinct()
    return (docs.withColumn(row_key, own_key).join(found, F.col(row_key) == F.col(key), "left")
            .withColumn("n_shingles", F.coalesce(F.col(own), F.lit(0).cast("long")))
            .withColumn("kept", F.coalesce(F.col(id_col).cast("long") == F.col("component_id"), F.lit(True)))
            .drop(own, key, row_key))
