"""Exact duplicates by salted combining, comparing whole texts at every stage.

Copies meet in three steps, each of which groups by the text itself and not
only by its digest: inside every task before anything is shuffled, then among
the rows that drew the same salt, then among the winners of the salts.  A text
that makes up a third of the corpus therefore sends at most one row per task
and salt to any reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.tables import free_name, without

SALTS = 64


def normalised(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _kept_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``digest, keep_id, group_size`` of every text, whatever its white space."""
    rows = docs.select(
        F.sha2(normalised(F.col(text_col)), 256).alias("digest"), normalised(F.col(text_col)).alias("content"),
        F.struct(F.coalesce(-F.length(text_col), F.lit(0)).alias("shorter"),
                 F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id")).alias("row"),
        F.pmod(F.xxhash64(id_col), F.lit(SALTS)).alias("salt"))
    salted = rows.groupBy("digest", "content", "salt").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    return (salted.groupBy("digest", "content").agg(F.min("row").alias("row"), F.sum("n").alias("group_size"))
            .select("digest", F.col("row.id").alias("keep_id"), "group_size"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one that ``exact_duplicates`` keeps.

    Whole rows travel once, dealt by text and id together, so that the copies of
    a frequent text spread over all tasks and only the id that stays finds a
    partner.
    """
    copy, size, turn = free_name(docs, "copy"), free_name(docs, "text_size"), free_name(docs, "turn")
    key = lambda digest, id_: F.concat_ws(":", digest, id_.cast("string"))
    kept = _kept_ids(docs, id_col, text_col).select(key(F.col("digest"), F.col("keep_id")).alias(copy))
    return (docs.withColumn(copy, key(F.sha2(normalised(F.col(text_col)), 256), F.col(id_col)))
            .withColumn(size, F.coalesce(F.length(text_col), F.lit(0)))
            .join(kept, copy, "left_semi")
            .withColumn(turn, F.row_number().over(Window.partitionBy(copy).orderBy(F.desc(size))))
            .where(F.col(turn) == 1).select(docs.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Texts are equal when their characters other than white space are.  Of
    equal texts the row with the most characters in the original text stays,
    then the one with the smallest id.  Added columns, which replace any of the
    same name: ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256`` (of the text without white space).

    Exactly one row of each text is ``kept``, also where several have the id
    ``keep_id`` or none has an id.  A null text counts as empty, and all empty or
    blank texts are equal.  A row with a null id stands for a text only where no
    row of that text has an id.
    """
    docs = without(docs, "keep_id", "group_size", "kept", "text_sha256")
    digest = F.sha2(normalised(F.col(text_col)), 256)
    winners = _kept_ids(docs, id_col, text_col)
    key, size, turn = "text_sha256", free_name(docs, "text_size"), free_name(docs, "turn")
    # A key of its own, so that the copies of one text are dealt out by id and not left where the join put them.
    same_id = Window.partitionBy(F.struct(key, F.col(id_col))).orderBy(F.desc(size))
    return (docs.withColumn(key, digest).withColumn(size, F.coalesce(F.length(text_col), F.lit(0)))
            .join(winners.withColumnRenamed("digest", key), key)
            .withColumn(turn, F.row_number().over(same_id))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col(turn) == 1))
            .drop(size, turn))
