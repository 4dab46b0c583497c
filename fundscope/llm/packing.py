"""Packs tokenized documents into fixed-length training sequences by minimum bin slack.

Only the number of pieces of each length matters to the packing, so the plan is
made from a histogram with at most ``capacity`` entries, whatever the size of
the corpus.  Every sequence starts with the longest piece left; a bitset of the
sums that the other lengths can reach shows the fullest combination, which is
then used as often as its lengths last.  The pieces take their places in that
plan by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.tables import stored
from fundscope.llm.tokenizer import tokenizer

END_ID = 0
RANK_BLOCKS = 256


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length make the fullest sequence that holds the longest one."""
    longest = max(counts)
    left = counts | {longest: counts[longest] - 1}
    room = capacity - longest
    reach, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n, c in left.items() if c and n <= room), reverse=True):
        most, part = min(left[length], room // length), 1
        while most and not reach >> room:
            part = min(part, most)
            steps.append((length, part, reach))
            reach |= reach << length * part & within
            most -= part
            part *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + part
            total -= length * part
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows ``length, first_rank, per_sequence, first_sequence, offset``: who goes where.

    From ``first_rank`` on, each ``per_sequence`` pieces of that length go next
    to each other into one sequence, starting at ``offset``, and the following
    ones into the next sequence.
    """
    counts = {n: c for n, c in counts.items() if c}
    ranks, sequence, plan = dict.fromkeys(counts, 0), 0, []
    while counts:
        used = fullest(counts, capacity)
        times, offset = min(counts[n] // k for n, k in used.items()), 0
        for length, k in used.items():
            plan.append((length, ranks[length], k, sequence, offset))
            offset += length * k
            ranks[length] += k * times
            counts[length] -= k * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return sorted(plan)


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                    end, start, piece = (len(ids) - 1) % capacity + 1, 0, 0
                    while start < len(ids):
                        own = ids[start:end].tobytes()
                        rows.append((doc, piece, start, end - start, zlib.crc32(own), own if with_ids else None))
                        start, end, piece = end, end + capacity, piece + 1
                kinds = (part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns[:5 + with_ids], PIECE_COLUMNS[:5 + with_ids])
    return run


PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def _places(plan: list[tuple[int, int, int, int, int]], names: list[str]):
    length, first, each, sequence, offset = np.array(plan, dtype=np.int64).reshape(-1, 5).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            k = _last_not_after(length, first, size, rank)
            turn, place = np.divmod(rank - first[k], each[k])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence[k] + turn), pa.array(offset[k] + place * size)],
                [*names, "sequence_id", "offset"])
    return run


def _last_not_after(length: np.ndarray, first: np.ndarray, own_length: np.ndarray, own_rank: np.ndarray) -> np.ndarray:
    """The last plan row of each piece's length that starts at or before its rank."""
    low, high = np.searchsorted(length, own_length, "left"), np.searchsorted(length, own_length, "right")
    while np.any(high - low > 1):
        middle = (low + high) // 2
        before = (first[np.minimum(middle, len(first) - 1)] <= own_rank) & (high - low > 1)
        low, high = np.where(before, middle, low), np.where(before | (high - low <= 1), high, middle)
    return low


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Places every document's tokens in as few sequences of at most ``capacity`` as it can.

    A document's tokens are followed by one end token.  Longer documents are cut
    into full pieces, of which the first may be shorter.  One row per piece:
    ``doc_id``, ``piece``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (the piece's place
    in its sequence, gapless from 0); with ``with_ids`` also ``ids``, the
    tokens as little-endian unsigned 32-bit numbers.

    Null and empty texts are packed as a lone end token.  Rows that repeat an id
    are packed each.  Other columns of ``docs`` are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = stored(docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        _pieces(tokenizer_path, capacity, with_ids), schema), "packing")
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BLOCKS)).cast("int"))
    blocks = stored(pieces.groupBy("length", "block").count(), "packing")
    # One number per possible length reaches the driver: at most `capacity` rows.
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = blocks.select("length", "block", (F.sum("count").over(
        Window.partitionBy("length").orderBy("block")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32"))
    names = PIECE_COLUMNS[:5 + with_ids]
    return (pieces.withColumn("own", own).join(before, ["length", "block"])
            .select(*names, (F.col("before") + F.col("own") - 1).alias("rank"))
            .mapInArrow(_places(packing_plan(counts, capacity), names), f"{schema}, sequence_id long, offset long"))
