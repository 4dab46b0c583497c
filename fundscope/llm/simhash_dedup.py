"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of all its shingles, so texts that share most of them get fingerprints that
differ in few bits.  Documents whose fingerprints differ in at most four are
linked.

Equal fingerprints are one class from the start.  The others meet where they
can: of seven parts of a fingerprint, four differing bits leave at least three
alone, so linked fingerprints share the values of some three parts.  Among those
that do, distances to a table of reference fingerprints decide who is compared:
the distances of two fingerprints to one reference differ by no more than the
fingerprints do themselves, so a pair is discarded as soon as one reference
tells it apart, and only the survivors are verified bit by bit.

No group sends out its pairs.  A group of any size is cut into blocks, each pair
of blocks is a task of its own, and each sends only the links that join what is
not yet joined there.  Tables of buckets and of groups grow with the documents, so
joins shuffle and sort them (``hint("merge")``) instead of broadcasting them, which
would collect them in the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.components import connected_components
from fundscope.llm.tables import free_name, stored, without

SEED = 42
MOST_BITS = 4
# Bits of each of the seven parts.
PARTS = [9, 9, 9, 9, 9, 9, 10]
PIVOTS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 24, dtype=np.uint64)
BLOCK = 2048
SLICE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's shingles as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    lasts = (ends[min(width, len(words)) - 1:] - 1).tolist()
    hashes = (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, lasts, strict=False))
    hashes = np.fromiter(hashes, np.uint64, len(lasts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", width: int = 5) -> DataFrame:
    """Every row of ``docs`` with the ``fingerprint`` of its text, a long, in place of any column of that name.

    Words are lower-cased from A to Z; repeated shingles of ``width`` words count
    each time.  A text of fewer words is one shingle.  Null, empty and blank
    texts have the fingerprint zero.  Texts are read whole.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), width) for text in texts], pa.int64())
    return without(docs, "fingerprint").withColumn("fingerprint", of(F.col(text_col).cast("string")))


def part_keys(fp: Column) -> Column:
    """A key for each choice of three parts, made of their values."""
    bounds = np.cumsum([0, *PARTS]).tolist()
    masks = [((1 << size) - 1) << at for at, size in zip(bounds, PARTS, strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(*[F.xxhash64(F.lit(k), fp.bitwiseAND(F.lit(signed(a | b | c))))
                     for k, (a, b, c) in enumerate(combinations(masks, 3))])


def spanning_links(group: np.ndarray, fps: np.ndarray, side: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join, in every group, the fingerprints within ``most_bits`` of each other, and no more links than that takes.

    ``group`` is sorted.  In a group of two blocks (``side`` 0 and 1) only fingerprints of different blocks are compared.
    """
    near = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    parent = np.arange(len(fps))
    links, step = [], 1
    at = np.flatnonzero(group[step:] == group[:-step])
    while len(at):
        a, b = at, at + step
        open_ = (parent[a] != parent[b]) & ((side[a] != side[b]) | (side[a] < 0))
        a, b = a[open_], b[open_]
        for k in range(len(PIVOTS)):
            close = np.abs(near[a, k] - near[b, k]) <= most_bits
            a, b = a[close], b[close]
        same = np.bitwise_count(fps[a] ^ fps[b]) <= most_bits
        for i, j in zip(a[same].tolist(), b[same].tolist(), strict=True):
            low, high = sorted((_root(parent, i), _root(parent, j)))
            if low != high:
                parent[high] = low
                links.append((i, j))
        if same.any():
            while (parent[parent] != parent).any():
                parent = parent[parent]
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
    return links


def _root(parent: np.ndarray, node: int) -> int:
    while parent[node] != node:
        node = parent[node]
    return int(node)


def _link_groups(most_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads rows sorted by group; a group that a batch cuts in two waits for the next one."""
        rest = None
        def linked(table: pa.Table) -> pa.RecordBatch:
            columns = [table.column(c).to_numpy() for c in ("bucket", "i", "j", "fp", "side")]
            group = np.cumsum(np.concatenate([[0], np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)])) if len(columns[0]) else columns[0]
            fps = columns[3]
            pairs = np.array(spanning_links(group, fps.view(np.uint64), columns[4], most_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(fps[pairs[:, 0]]), pa.array(fps[pairs[:, 1]])], ["a", "b"])
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = [table.column(c).to_numpy() for c in ("bucket", "i", "j")]
            turns = np.flatnonzero(np.any([c[1:] != c[:-1] for c in keys], axis=0)) if len(table) > 1 else []
            cut = int(turns[-1]) + 1 if len(turns) else 0
            if cut:
                yield linked(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield linked(rest)
    return run


def link_fingerprints(fps: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints ``fp`` that differ in at most ``most_bits`` bits."""
    keyed = fps.select("fp", F.explode(part_keys(F.col("fp"))).alias("bucket"))
    blocks = keyed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (keyed.join(blocks.hint("merge"), "bucket").select("bucket", "fp", own.alias("own"), every)
             .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp",
                     F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    return (dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "side")
            .mapInArrow(_link_groups(most_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", most_bits: int = MOST_BITS) -> DataFrame:
    """Every row of ``docs``, which have a ``fingerprint``, with its group of near-duplicates.

    Two rows are linked when their fingerprints differ in at most ``most_bits``
    bits, four at most.  Added columns, which replace any of the same name:
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether that is the row's own id).  ``docs`` is read twice, so
    store fingerprints before grouping them.

    Texts without words share the fingerprint zero and are linked like any
    other.  Rows that repeat an id each have their own text's group.  A row with
    a null id links others but gives no group its id; where a group has no id at
    all, ``component_id`` is null and its rows are kept.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    docs = without(docs, "component_id", "kept")
    classes = docs.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("id"))
    classes = stored(classes, "simhash_dedup")
    parts = connected_components(stored(link_fingerprints(classes.select("fp"), most_bits), "simhash_dedup"))
    labels = classes.join(parts.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    key = free_name(docs, "fp_found")
    groups = labels.select("fp", "component").join(smallest.hint("merge"), "component").select(F.col("fp").alias(key), "component_id")
    return (docs.join(groups.hint("merge"), F.col("fingerprint") == F.col(key), "left")
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))
            .drop(key))
