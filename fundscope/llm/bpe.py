"""Encodes and decodes texts with byte-pair tokens, with frequent words read from a transducer.

The space-separated words of all documents are counted first.  The frequent ones
go with their token ids into a lexicon (see ``lexicon``) that every executor
maps into memory.  Encoding then splits texts at spaces, looks all distinct
words of a slice up at once and merges the unseen ones exactly, so the ids never
depend on what the lexicon holds.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.lexicon import Lexicon, build_lexicon, mapped_lexicon
from fundscope.llm.tokenizer import ByteTokenizer, ranges, tokenizer

LEXICON_WORDS = 50_000
COUNTED_WORDS = 500_000
SLICE_CHARACTERS = 3_000_000


# A space that other white space both precedes and follows belongs to a longer token.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def divisible(text: str, specials: dict[str, int]) -> bool:
    """Whether a text's ids are those of its first word and of every other word with the space before it.

    Words end at spaces.  Tokens never cross from a word into the next space,
    but they can join runs of white space and names of special tokens.
    """
    return not INNER_SPACE.search(text) and not any(s in text for s in specials)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words that make up at least one in ``LEXICON_WORDS`` of the words counted together.

    A word with that share of the whole corpus has it in some part as well.
    """
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        least = counts.total() / LEXICON_WORDS
        own = {w: n for w, n in counts.items() if n >= least}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").split(" ")[1:])
            if len(counts) > COUNTED_WORDS:
                yield flush()
    yield flush()


def ship_lexicon(texts: DataFrame, tokenizer_path: str) -> str:
    """Counts words in the one column of ``texts`` and sends the lexicon's file to all executors.

    Returns the file's name there.  At most ``LEXICON_WORDS`` words reach the
    driver.
    """
    words = (texts.mapInArrow(_frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).collect())
    merge = tokenizer(tokenizer_path).merge
    name = f"lexicon-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="lexicon-")
    build_lexicon({b" " + r["word"].encode(): merge(" " + r["word"]) for r in words}).tofile(os.path.join(folder, name))
    texts.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode_texts(texts: list[str], tokens: ByteTokenizer, lexicon: Lexicon) -> list[np.ndarray]:
    """The ids of each text."""
    # Keys are words that follow a space, and one-element tuples of whole beginnings of texts.
    number: defaultdict[str | tuple[str], int] = defaultdict(lambda: len(number))
    codes, sizes = [], []
    for text in texts:
        first, *rest = text.split(" ") if divisible(text, tokens.specials) else [text]
        codes.append(number[first,])
        codes.extend(map(number.__getitem__, rest))
        sizes.append(1 + len(rest))
    words = list(number)
    spelled = [b"" if type(w) is tuple else b" " + w.encode() for w in words]
    ranks = lexicon.rank(spelled)
    seen = np.flatnonzero(ranks >= 0)
    ids, counts = lexicon.pick(ranks[seen])
    ends = np.zeros(len(words), np.int64)
    ends[seen] = np.cumsum(counts)
    starts = ends.copy()
    starts[seen] -= counts
    unseen = np.flatnonzero(ranks < 0).tolist()
    # Words without outer white space merge alike side by side: one call does them all.
    solid = [k for k in unseen if type(words[k]) is str and words[k] and words[k] == words[k].strip()]
    merged = tokens.encode_plain(b"".join([spelled[k] for k in solid]).decode())
    done = np.cumsum(tokens.token_starts[merged + np.int64(1)] - tokens.token_starts[merged])
    bounds = np.searchsorted(done, np.cumsum([0, *(len(spelled[k]) for k in solid)]), "right") + len(ids)
    starts[solid], ends[solid] = bounds[:-1], bounds[1:]
    others, before = array("I"), len(ids) + len(merged)
    for k in sorted(set(unseen).difference(solid)):
        word = words[k]
        starts[k] = before + len(others)
        others.extend(tokens.encode(word[0]).tolist() if type(word) is tuple else tokens.merge(" " + word))
        ends[k] = before + len(others)
    pool = np.concatenate([ids, merged, np.array(others, np.uint32)]).astype("<u4")
    every = np.array(codes, dtype=np.int64)
    flat = pool[ranges(starts[every], ends[every])]
    bounds = np.cumsum(np.concatenate([[0], (ends - starts)[every]]))[np.cumsum([0, *sizes])]
    return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _by_slices(values: pa.Array, size: Callable, run: Callable, kind: pa.DataType) -> pa.Array:
    """``run`` over lists of values whose sizes add up to ``SLICE_CHARACTERS``, or a single larger one."""
    done, waiting, total = [], [], 0
    for value in values:
        value = value.as_py()
        if waiting and total + size(value) > SLICE_CHARACTERS:
            done.append(pa.array(run(waiting), kind))
            waiting, total = [], 0
        waiting.append(value)
        total += size(value)
    return pa.concat_arrays([*done, pa.array(run(waiting), kind)]) if waiting else pa.array([], kind)


def encoder(tokenizer_path: str, lexicon_name: str) -> Callable[[Column], Column]:
    """A column function from texts to their ids as little-endian unsigned 32-bit numbers; null counts as empty."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokens, lexicon = tokenizer(tokenizer_path), mapped_lexicon(SparkFiles.get(lexicon_name))
        run = lambda part: [ids.tobytes() for ids in encode_texts([t or "" for t in part], tokens, lexicon)]
        return _by_slices(texts, lambda t: len(t or ""), run, pa.binary())
    return encode


def decoder(tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function from ids to text; bytes that are no valid UTF-8 become replacement characters."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = tokenizer(tokenizer_path)
        return pa.array([None if own.as_py() is None else
                         tokens.decode(np.frombuffer(own.as_py(), "<u4")).decode("utf-8", "replace") for own in ids], pa.string())
    return decode


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``token_ids`` (as ``encoder`` gives them) and ``decoded_text``.

    The added columns replace any of the same name.  Null and empty texts have
    no ids and decode to an empty text.  Names of special tokens inside a text
    become those tokens.
    """
    docs = docs.drop("token_ids", "decoded_text")
    name = ship_lexicon(docs.select(F.col(text_col).cast("string")), tokenizer_path)
    return (docs.withColumn("token_ids", encoder(tokenizer_path, name)(F.col(text_col).cast("string")))
            .withColumn("decoded_text", decoder(tokenizer_path)(F.col("token_ids"))))
