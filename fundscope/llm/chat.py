"""Formats conversations for training, token by token.

Each turn reads ``<|turn|>role<|text|>the text<|end|>``.  The three marks are
reserved ids above the tokenizer's own and are spliced in between segments that
are encoded separately, so no text can produce them.  Texts and roles are
escaped as well, which keeps the rendered string as safe as the ids.  Which
tokens count for the loss follows from prefix sums of the segments' lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.tokenizer import ByteTokenizer, tokenizer

MARKS = ["<|turn|>", "<|text|>", "<|end|>"]
LEARNED_ROLE = "assistant"


def escaped(text: str) -> str:
    """The text with a backslash before every backslash and inside every ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str, tokens: ByteTokenizer) -> tuple[np.ndarray, np.ndarray, str]:
    """A turn's ids, its loss mask and its rendered string."""
    mark = [np.array([tokens.size + k]) for k in range(len(MARKS))]
    parts = [mark[0], tokens.encode_plain(escaped(role)), mark[1], tokens.encode_plain(escaped(text)), mark[2]]
    ends = np.cumsum([len(p) for p in parts])
    edges = np.zeros(ends[-1] + 1, dtype=np.int64)
    if role == LEARNED_ROLE:
        edges[ends[2]] += 1
        edges[ends[3]] -= 1
    return np.concatenate(parts), np.cumsum(edges[:-1]), MARKS[0] + escaped(role) + MARKS[1] + escaped(text) + MARKS[2]


def format_conversations(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per turn of ``rows`` (``conv_id, turn, role, text``), ready to be laid end to end.

    Columns: ``conv_id``, ``position`` (of the turn in its conversation, from 0),
    ``token_offset`` (the conversation's tokens before it), ``input_ids``,
    ``loss_mask`` (1 for the tokens of assistant texts, else 0) and ``formatted``.
    Turns stay separate rows, so a very long conversation never becomes one value.

    Turns are ordered by number, nulls first, then by role and text; rows that
    repeat a number all stay.  Null roles and texts count as empty.  Rows with a
    null ``conv_id`` form one conversation.  Other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [format_turn(r or "", t or "", tokens)
                        for r, t in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([m[0] for m in made], pa.list_(pa.int32())),
                     pa.array([m[1] for m in made], pa.list_(pa.int8())), pa.array([m[2] for m in made], pa.string())],
                    [*part.schema.names, "input_ids", "loss_mask", "formatted"])

    rows = rows.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    made = rows.mapInArrow(encode, f"{kinds}, input_ids array<int>, loss_mask array<tinyint>, formatted string")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = F.sum(F.size("input_ids").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return made.select("conv_id", (F.row_number().over(order) - 1).alias("position"),
                       (so_far - F.size("input_ids")).alias("token_offset"), "input_ids", "loss_mask", "formatted")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokens: ByteTokenizer) -> tuple[str, str, str]:
    """Role, text and the text under the loss mask, read back from a turn's ids."""
    text_at, end = np.flatnonzero(ids == tokens.size + 1)[0], len(ids) - 1
    read = lambda own: unescaped(tokens.decode(own).decode("utf-8"))
    return read(ids[1:text_at]), read(ids[text_at + 1:end]), read(ids[mask == 1])


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations hold, read back from their ids: a check of a written training set.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text
    and line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask; ``formatted_chars``.  Each conversation is read as a
    stream of turns, whatever its length.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, own, state = tokenizer(tokenizer_path), None, None
        pack = lambda: pa.RecordBatch.from_pylist([{
            "conv_id": own[0], "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
            "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}], schema)
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for row in batch.to_pylist():
                if own != (row["conv_id"],):
                    if own:
                        yield pack()
                    own, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned = read_turn(np.array(row["input_ids"]), np.array(row["loss_mask"]), tokens)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += row["n_characters"]
        if own:
            yield pack()

    return (formatted.select("conv_id", "position", "input_ids", "loss_mask", F.length("formatted").alias("n_characters"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
