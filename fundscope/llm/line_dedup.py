"""Removes passages that repeat across the corpus, by overlapping windows of three lines.

Every run of three lines is hashed, windows that overlap included, and so is
every run of three phrases, which serve as the lines of text that has long ones
or breaks them elsewhere.  From its fourth word on, a phrase ends with a sentence or
between two words whose adjoining letters are in fixed sets.  So the words alone
decide, and after a few phrases copies of a passage are cut alike wherever they stand.

The first occurrence of a window anywhere in the corpus stays whole.  Lines and
phrases in windows that repeat it go: three lines, or more than 30 words.  So
whatever is removed has an equal earlier in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.tables import free_name, stored, without

WINDOW = 3
# Repeated phrases of no more words stay.
FEW_WORDS = 30

# Texts are cut as their UTF-8 bytes, one character each, so that the last byte
# of a letter tells letters of every script apart.
LAST = "[dkluxzDKLUXZ258.?;" + "".join(rf"\x{byte:X}" for byte in range(0x81, 0xC0, 4)) + "]"
FIRST = "[bcfhmpvBCFHMPV37]"
# Possessive, as long texts would overflow the stack otherwise.  The rest of a text is its last phrase.
PHRASE = (rf"\s*+(?:\S+\s++){{3}}+(?:\S+(?<!{LAST})\s++(?!{FIRST})){{0,28}}+\S+\s++"
          r"|[\x00-\xFF]++")


def _bytes(text: Column) -> Column:
    return F.decode(text.cast("string").cast("binary"), "ISO-8859-1")


def _text(characters: Column) -> Column:
    return F.encode(characters, "ISO-8859-1").cast("string")


def _phrases(characters: Column) -> Column:
    """The phrases with the white space behind them; joined, they are the text again."""
    return F.regexp_extract_all(characters, F.lit(PHRASE), F.lit(0))


def _windows(pieces: Column, kind: int) -> Column:
    """A hash of each piece and the two after it; null if they have no words."""
    def window(piece: Column, k: Column) -> Column:
        three = [piece, *(F.get(pieces, k + step) for step in range(1, WINDOW))]
        return F.when(F.trim(F.concat(*three)) != "", F.xxhash64(F.lit(kind), *three))
    return F.slice(F.transform(pieces, window), 1, F.greatest(F.size(pieces) - (WINDOW - 1), F.lit(0)))


def passage_windows(docs: DataFrame) -> DataFrame:
    """``id``, ``version`` (a digest of the text) and the hashes of all windows of ``lines`` and ``phrases``.

    Lines and phrases count as equal if their words are.
    """
    even = F.regexp_replace("characters", r"\x20[\x20\x09\x0B-\x0D]+|[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*", " ")
    flat = F.concat(F.array_join(F.array_remove("lines", ""), " "), F.lit(" "))
    return (docs.select("id", F.xxhash64("text").alias("version"), _bytes(F.col("text")).alias("characters"))
            .select("id", "version", F.transform(F.split(even, "\n"), F.trim).alias("lines"))
            .select("id", "version", "lines", _phrases(flat).alias("phrases"))
            .select("id", "version", _windows(F.col("lines"), 0).alias("lines"), _windows(F.col("phrases"), 1).alias("phrases")))


def _covered(places: Column) -> Column:
    """The numbers of all pieces in the windows at ``places``."""
    return F.array_distinct(F.flatten(F.transform(places, lambda k: F.sequence(k, k + (WINDOW - 1)))))


def _runs(numbers: Column) -> Column:
    """First and last of each run of successive numbers in a sorted array."""
    firsts = F.filter(numbers, lambda n, k: (k == 0) | (F.get(numbers, k - 1) < n - 1))
    lasts = F.filter(numbers, lambda n, k: (k == F.size(numbers) - 1) | (F.get(numbers, k + 1) > n + 1))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def _without_phrases(phrases: Column, runs: Column) -> Column:
    """The joined phrases, with only the line feeds of those in ``runs``."""
    joined = lambda a, b: F.array_join(F.slice(phrases, a + 1, b - a), "")
    after = lambda k: F.coalesce(F.try_element_at(runs, k)["last"] + 1, F.lit(0))
    kept = F.transform(runs, lambda run, k: F.concat(
        joined(F.when(k == 0, 0).otherwise(F.get(runs, k - 1)["last"] + 1), run["first"]),
        F.regexp_replace(joined(run["first"], run["last"] + 1), r"[^\n]+", "")))
    return F.concat(F.array_join(kept, ""), joined(after(F.lit(-1)), F.size(phrases)))


def _without_lines(before: Column, after: Column, gone: Column) -> Column:
    """The lines ``after`` phrases went, without those numbered in ``gone`` and those that lost their last word."""
    blank = lambda line: ~F.rlike(line, F.lit(r"\S"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size(before) - 1), gone)
    left = F.filter(numbers, lambda k: ~blank(F.get(after, k)) | blank(F.get(before, k)))
    return F.array_join(F.transform(left, lambda k: F.get(after, k)), "\n")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the text freed of repeated passages of three lines, or of about 50 words and more.

    Lines end at line feeds; lines and phrases are compared by their words.  Some
    words at either end of a repeated run of words can stay, a dozen on average, and
    no run of 30 words or fewer goes unless it fills three lines.  So about one in ten
    passages of 50 words inside longer lines stays, and one in fifty of 80 words.  "First" is by id, then by
    position.  Added columns, which replace any of the same name: ``n_lines``
    (before) and ``n_removed_lines``.

    Null texts stay as they are, and so do windows of blank lines.  Rows that
    repeat an id each lose only what their own text repeats; those with equal
    texts count as one document.  Rows with a null id are left alone.
    """
    docs = without(docs, "n_lines", "n_removed_lines")
    windows = stored(passage_windows(docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
                                     .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))), "line_dedup")
    repeated = stored(windows.select(F.explode(F.concat("lines", "phrases")).alias("h")).where("h is not null")
                      .groupBy("h").count().where("count > 1").select("h"), "line_dedup")
    # Places are even for lines and odd for phrases.
    placed = [windows.select("id", "version", F.posexplode(c).alias("k", "h")).where("h is not null")
              .select("id", "version", (2 * F.col("k") + kind).alias("place"), "h") for kind, c in enumerate(("lines", "phrases"))]
    hits = stored(placed[0].unionAll(placed[1]).join(repeated, "h"), "line_dedup")
    first = hits.groupBy("h").agg(F.min(F.struct("id", "version", "place")).alias("first"))
    again = F.struct("id", "version", "place") != F.col("first")
    key, version, marks, characters, phrases, gone, runs, left = (free_name(docs, name) for name in (
        "marked_id", "marked_version", "marks", "characters", "phrases", "gone", "runs", "left"))
    marked = (hits.join(first, "h").groupBy(F.col("id").alias(key), F.col("version").alias(version))
              .agg(F.collect_list(F.struct("place", again.alias("again"))).alias(marks))
              .where(F.exists(marks, lambda m: m["again"])))

    def pieces(kind: int) -> Column:
        """The lines or phrases that repeat, but for those in first occurrences."""
        places = lambda wanted: F.transform(
            F.filter(marks, lambda m: (m["place"] % 2 == kind) & (m["again"] == wanted)), lambda m: F.shiftright(m["place"], 1))
        return F.array_sort(F.array_except(_covered(places(True)), _covered(places(False))))

    words = lambda run: F.regexp_count(F.array_join(F.slice(phrases, run["first"] + 1, run["last"] - run["first"] + 1), ""), F.lit(r"\S+"))
    lines = lambda text: F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return (docs.join(marked, (docs[id_col] == F.col(key)) & (F.xxhash64(docs[text_col].cast("string")) == F.col(version)), "left")
            .withColumn(characters, F.when(F.col(key).isNotNull(), _bytes(F.col(text_col))))
            .withColumns({phrases: _phrases(F.col(characters)), gone: pieces(1)})
            .withColumn(runs, F.filter(_runs(F.col(gone)), lambda run: words(run) > FEW_WORDS))
            .withColumn(left, _without_phrases(F.col(phrases), F.col(runs)))
            .withColumns({phrases: F.split(characters, "\n"), runs: F.split(left, "\n"), gone: pieces(0)})
            .withColumn(left, _text(_without_lines(F.col(phrases), F.col(runs), F.col(gone))))
            .withColumn("n_lines", lines(F.col(text_col)))
            .withColumn("n_removed_lines", F.when(F.col(left).isNull(), 0).when(F.col(left) == "", F.col("n_lines"))
                        .otherwise(F.col("n_lines") - lines(F.col(left))))
            .withColumn(text_col, F.coalesce(left, text_col)).drop(key, version, marks, characters, phrases, gone, runs, left))
