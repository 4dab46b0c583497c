"""Groups spelling variants of words by an index of variable-length grams.

Words that one inserted, deleted or replaced letter tells apart are near.  They
share most of their grams, so only words with a gram in common are compared:

1. A word is read as a ring, closed by a mark, and gives one gram for each
   place: the shortest that few words share, of two to five letters.  The gram
   dictionary is pruned by frequency in this way; only grams too frequent to
   index are extended by a letter.
2. One edit changes the grams that hold the edited letter and no others.  The
   most grams of a word that hold any one of its letters bound how many an edit
   can affect, and at least one gram of every word of five letters stays.
3. With grams in order from rare to frequent, two near words therefore share one
   of their first grams, one more than the bound of each.  Only the lists of
   those are merged, where the gram stands in its place or one off.
4. The words found are verified by their edit distance.

All steps are joins and aggregates over the vocabulary, which grows far more slowly
than the text it comes from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.expressions import let
from fundscope.llm.tables import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
SHORTEST, LONGEST = 2, 5
FREQUENT = 64
MARK = "$"
# Distinct words that a task counts before it passes them on.
MOST_HELD = 100_000
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters up to U+00FF, lower-cased from A to Z, one byte (Latin-1) a letter."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often the texts hold each run of letters; null texts hold none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
            if len(counts) > MOST_HELD:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    def batch_of(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def gram_places(words: DataFrame, frequent: int) -> DataFrame:
    """``word, grams``: for each place of the ring the chosen gram, as structs ``rows`` (places with it), ``gram``, ``place``, ``size``.

    Grams are numbers with eight bits a letter, so that joins sort and compare numbers.
    """
    ring = F.transform(F.split(F.concat("word", F.lit(MARK), F.substring("word", 1, LONGEST - 1)), ""), lambda c: F.ascii(c).cast("long"))
    cut = lambda codes, i: sum((F.get(codes, i + k) * F.lit(1 << 8 * (LONGEST - 1 - k)) for k in range(1, LONGEST)), F.get(codes, i) * F.lit(1 << 8 * (LONGEST - 1)))
    cuts = let(ring, lambda codes: F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: cut(codes, i)))
    cuts = stored(words.select("word", F.posexplode(cuts).alias("place", "longest")), "spelling")
    # Distinct longest grams are few beside their places, so each is looked up once.
    gram = F.expr(f"shiftright(longest, 8 * ({LONGEST} - size))")
    kinds = (cuts.groupBy("longest").agg(F.count("*").alias("rows"))
             .select("longest", "rows", F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")).withColumn("gram", gram))
    counts = kinds.groupBy("gram").agg(F.sum("rows").alias("rows"))
    # One number holds the size and, below it, the count, so that the shortest comes from a plain minimum.
    best = F.min(F.shiftleft(F.col("size").cast("long"), 48) + F.col("rows"))
    chosen = (kinds.drop("rows").join(counts, "gram").where((F.col("rows") <= frequent) | (F.col("size") == LONGEST))
              .groupBy("longest").agg(best.alias("best"))
              .select("longest", F.shiftright("best", 48).cast("int").alias("size"), F.col("best").bitwiseAND((1 << 48) - 1).alias("rows"))
              .withColumn("gram", gram))
    return cuts.join(chosen, "longest").groupBy("word").agg(F.collect_list(F.struct("rows", "gram", "place", "size")).alias("grams"))


def affected_grams(places: pa.ListArray, sizes: pa.ListArray) -> np.ndarray:
    """For each word, given its grams' places and sizes, the most grams that hold any one of its letters."""
    ring = places.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(ring) - ring
    first, n = np.repeat(starts, ring), np.repeat(ring, ring)
    place, size = places.flatten().to_numpy(), np.empty(len(first), np.int32)
    size[first + place] = sizes.flatten().to_numpy()
    at = np.arange(len(first)) - first
    holding = sum((size[first + (at - k) % n] > k).astype(np.int32) for k in range(LONGEST))
    holding[starts + ring - 1] = 0  # The mark is no letter.
    return np.maximum.reduceat(holding, starts) if len(ring) else holding


def letter_bits(words: pa.StringArray) -> np.ndarray:
    """For each word, which may not be empty, one bit of 64 for each letter that it holds."""
    words = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    bits = np.int64(1) << (np.frombuffer(b"".join(words), np.uint8) & 63).astype(np.int64)
    return np.bitwise_or.reduceat(bits, np.cumsum(sizes) - sizes) if len(words) else bits


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``word, near``: every two of the distinct words, of five letters or more, that are one edit apart, both ways round."""
    @F.arrow_udf("struct<bound:int,bits:long>")
    def measure(words: pa.Array, places: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(affected_grams(places, sizes), pa.int32()), pa.array(letter_bits(words), pa.int64())],
                                          ["bound", "bits"])
    listed = gram_places(words, frequent).withColumn("m", measure("word", "grams.place", "grams.size"))
    first = F.slice(F.sort_array("grams"), F.lit(1), F.col("m.bound") + 1)
    index = stored(listed.select("word", F.length("word").alias("letters"), "m.bits", F.explode(first).alias("g"))
                   .select("word", "letters", "bits", "g.gram", "g.place"), "spelling")
    # Behind an added letter, grams of the longer word stand one place further on.
    spot = lambda shorter, before: F.xxhash64("gram", F.col("letters") - shorter, F.col("place") - before)
    probes = index.select(F.col("word").alias("near"), F.col("letters").alias("near_letters"), F.col("bits").alias("near_bits"),
                          F.explode(F.array(spot(0, 0), spot(1, 0), spot(1, 1))).alias("spot"))
    # One edit takes away one kind of letter at most, and adds one at most.
    alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 2
    pairs = (index.withColumn("spot", spot(0, 0)).join(probes, "spot")
             .where((F.col("near_letters") > F.col("letters")) | (F.col("word") < F.col("near")))
             .where(alike & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct())
    pairs = stored(pairs, "spelling")
    return pairs.union(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: the last word that forms lead to, which has no form itself.

    Each round doubles the steps taken.  Forms must not lead in circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def group_spellings(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                    least_count: int = LEAST_COUNT, times: int = 2) -> DataFrame:
    """The words of the texts, each with the spelling it is probably a variant of.

    Words are runs of letters up to U+00FF, lower-cased from A to Z, with at least
    ``least_letters`` (5 or more) letters and ``least_count`` occurrences.  Returns
    ``word``, ``form`` (its most frequent near word, the first in code-point order
    of equals, if that occurs at least ``times``, 2 or more, as often; else null),
    ``root`` (the last word that forms lead to, or the word itself), ``n``
    (occurrences), ``n_near`` (near words) and ``form_n`` (occurrences of ``form``).

    Null and empty texts have no words.  Repeated rows count each time.  Other
    columns play no part.
    """
    if least_letters < LONGEST or times < 2:
        raise ValueError(f"least_letters must be {LONGEST} or more, and times 2 or more")
    words = stored(count_words(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "spelling")
    near = near_words(words.select("word"))
    best = (near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    fits = -F.col("best.less") >= times * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "spelling")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
