"""Quality rules: plain counts, and how far a document's profile is from its language.

A profile holds two histograms: characters by class, and the most common words
of some languages.  Each language's reference is the sum of the profiles of
all its documents that pass the plain rules.  A document is compared by
Jensen-Shannon distance with the references of the languages in ``COMMON_WORDS``
and with that of its own language, whose common words are counted in all its
documents; the nearest reference counts.  Where a document's language has no
reference, the plain rules alone decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.expressions import WORD, count_characters, let
from fundscope.llm.tables import free_name, stored

COMMON_WORDS = {
    "en": "the of and to in is that for it as with on by at this be are from was or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
WORDS = sorted(set().union(*COMMON_WORDS.values()))
SYMBOLS = "#*$%&|<>"
CLASSES = {"capitals": "A-Z", "digits": "0-9", "punctuation": ".,;:!?'\"()\\-"}
N_COMMON_WORDS = 20
# A language of fewer words has no reference: few documents differ from their own sum by chance.
MIN_REFERENCE_WORDS = 5_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A profile needs this many words before its distances mean more than chance.
MIN_WORDS_FOR_CLASSES = 50
MIN_WORDS_FOR_WORDS = 150
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.27


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the array ``words``.

    Windows are sorted by 33 bits of a hash, with their position in the other 31.
    Neighbours with equal bits are compared word by word, so the count is exact.
    """
    def positions(sorted_keys: Column, same) -> Column:
        near = lambda i: same(F.get(sorted_keys, i))
        return F.filter(sorted_keys, lambda x, i: (same(x) == near(i + 1)) | F.coalesce(same(x) == near(i - 1), F.lit(False)))
    window = lambda i: [F.get(words, i + k) for k in range(3)]
    packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.shiftleft(F.xxhash64(*window(i)), 31) + i)
    likely = let(F.sort_array(packed), lambda keys: F.transform(
        positions(keys, lambda x: F.shiftright(x, 31)), lambda x: x.bitwiseAND((1 << 31) - 1).cast("int")))
    spelled = F.transform(likely, lambda i: F.struct(F.concat_ws(" ", *window(i)).alias("w"), i.alias("i")))
    repeated = let(F.array_sort(spelled), lambda keys: positions(keys, lambda x: x["w"]))
    covered = let(F.array_sort(F.transform(repeated, lambda x: x["i"])), lambda at: F.aggregate(
        F.transform(at, lambda x, k: F.least(F.lit(3), x - F.coalesce(F.get(at, k - 1), F.lit(-3)))),
        F.lit(0), lambda a, b: a + b))
    return F.when(F.size(words) > 3, covered).otherwise(0).cast("long")


def word_histogram(words: Column, listed: Column) -> Column:
    """How often each of the ``listed`` words is in ``words``, which holds no others."""
    found = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
    return let(found, lambda f: F.transform(listed, lambda w: (
        (F.length(f) - F.length(F.replace(f, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2)).cast("long")))


def document_profile(text: Column, own_words: Column) -> Column:
    """One struct with the counts of a text that the rules need; ``own_words`` are its language's, or null."""
    def counts(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(WORDS))
        histogram = word_histogram(common, F.array(*map(F.lit, WORDS)))
        own = let(F.filter(words, lambda w: F.array_contains(own_words, w)), lambda found: F.concat(
            word_histogram(found, own_words), F.array((F.size(words) - F.size(found)).cast("long"))))
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"), F.size(common).cast("long").alias("n_common"),
            (F.octet_length(joined) - F.length(joined)).cast("long").alias("non_ascii"), histogram.alias("words"),
            F.when(own_words.isNotNull(), own).alias("own_words"))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of a histogram column from a fixed distribution."""
    total = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
    term = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    def distance(n: Column) -> Column:
        parts = F.zip_with(p, q, lambda x, y: let((x / n + y) / 2, lambda m: term(x / n, m) + term(y, m)))
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))
    return F.when(total > 0, let(total, distance)).otherwise(1.0)


def _common_words(texts: DataFrame) -> DataFrame:
    """``lang`` and ``own_words``, its most frequent words of letters, for each language not in ``COMMON_WORDS``."""
    counts = (texts.where(~F.col("lang").isin(*COMMON_WORDS))
              .select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
              .where(F.col("word").rlike(r"^[\p{L}\p{M}]+$")).groupBy("lang", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= N_COMMON_WORDS)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("own_words")))


def _own_references(profiles: DataFrame) -> DataFrame:
    """As ``_references``, a row for each language not in ``COMMON_WORDS`` that has enough words."""
    def share(name: str, n: int) -> Column:
        sums = F.filter(F.array(*[F.sum(F.get(name, F.lit(k))) for k in range(n)]), lambda x: x.isNotNull())
        return let(sums, lambda a: F.transform(a, lambda x: (x + 1) / (F.aggregate(a, F.lit(0).cast("long"), lambda t, y: t + y) + F.size(a))))
    return (profiles.where(F.col("own_words").isNotNull() & ~F.col("base_failed")).groupBy("lang")
            .agg(share("classes", len(CLASSES) + 4).alias("own_classes_share"), share("own_words", N_COMMON_WORDS + 1).alias("own_words_share"),
                 F.sum("n_words").alias("n_reference")).where(F.col("n_reference") >= MIN_REFERENCE_WORDS).drop("n_reference"))


def _references(profiles: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Per language, the distributions of its documents that pass the plain rules, add-one smoothed."""
    sums = [F.array(*[F.sum(F.get(name, F.lit(k))) for k in range(n)]).alias(name)
            for name, n in (("classes", len(CLASSES) + 4), ("words", len(WORDS) + 1))]
    # One row per language of COMMON_WORDS at most.
    rows = profiles.where(F.col("lang").isin(*COMMON_WORDS) & ~F.col("base_failed")).groupBy("lang").agg(*sums).orderBy("lang").collect()
    share = lambda counts: [(c + 1) / (sum(counts) + len(counts)) for c in counts]
    return {r["lang"]: {name: share(r[name]) for name in ("classes", "words")} for r in rows}


def _judged(docs: DataFrame, columns: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every row's counts and verdict, beside a struct ``row`` of these ``columns`` of it."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    row = F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row")
    own = free_name(docs, "own_words")
    listed = stored(_common_words(docs.select(F.col(lang_col).alias("lang"), text.alias("text"))), "quality")
    listed = listed.select(F.col("lang").alias(free_name(docs, "listed_lang")), F.col("own_words").alias(own))
    counted = docs.join(F.broadcast(listed), docs[lang_col] == listed[listed.columns[0]], "left").select(
        row, F.col(lang_col).alias("lang"), document_profile(text, F.col(own)).alias("p"), F.length(text).alias("n"),
        count_characters(text, SYMBOLS).alias("n_symbols"), let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        *[count_characters(text, kept).alias(name) for name, kept in CLASSES.items()])
    rest = F.greatest(F.lit(0), F.col("p.word_chars") - F.col("n_symbols") - F.col("p.non_ascii") - sum(map(F.col, CLASSES), F.lit(0)))
    profiles = stored(counted.select(
        "row", "lang", "p.n_words", "p.word_chars", "n_symbols", "n_dup_lines", "p.n_repeat_words",
        F.array(*CLASSES, "n_symbols", "p.non_ascii", F.col("n") - F.col("p.word_chars"), rest).alias("classes"),
        F.concat("p.words", F.array(F.col("p.n_words") - F.col("p.n_common"))).alias("words"),
        "p.own_words", ((F.col("p.n_words") < MIN_WORDS) | (100 * F.col("p.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("p.n_words"))).alias("base_failed")),
        "quality")
    references = _references(profiles)
    profiles = profiles.join(F.broadcast(stored(_own_references(profiles), "quality")), "lang", "left")
    own_share = F.col("own_words_share")
    judged = own_share.isNotNull() | F.coalesce(F.col("lang").isin(*references), F.lit(False))

    def nearest(name: str, own_name: str) -> Column:
        own = F.when(own_share.isNotNull(), js_distance(F.col(own_name), F.col(f"own_{name}_share")))
        listed = [js_distance(F.col(name), F.array(*map(F.lit, r[name]))) for r in references.values()]
        return F.when(judged, F.least(own, *listed, F.lit(1.0))).otherwise(0.0)
    far = (((F.col("n_words") >= MIN_WORDS_FOR_CLASSES) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | ((F.col("n_words") >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return (profiles.withColumn("class_distance", nearest("classes", "classes")).withColumn("word_distance", nearest("words", "own_words"))
            .withColumn("kept", ~F.col("base_failed") & ~far)
            .drop("classes", "words", "own_words", "own_classes_share", "own_words_share", "lang"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every document's counts and verdict: one row per row of ``docs``, with its id and no other column of it.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows that the text holds
    twice or more), ``class_distance``, ``word_distance``, ``base_failed`` (fewer
    than 50 words, or over half of them repeated) and ``kept``.

    Null, empty and blank texts have no words and fail.  Documents of null
    language, or of one without a reference, have distances of 0 and are judged by
    the plain rules alone.  Rows that repeat an id are judged each.
    """
    return _judged(docs, [id_col], text_col, lang_col).select("row.*", "*").drop("row")


def keep_good_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns; each row is judged by itself."""
    return _judged(docs, docs.columns, **columns).where("kept").select("row.*")
