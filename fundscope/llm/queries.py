"""Corpus jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.bpe import encode_and_decode
from fundscope.llm.exact_dedup import exact_duplicates
from fundscope.llm.language import identify_languages, learn_languages
from fundscope.llm.line_dedup import remove_repeated_lines
from fundscope.llm.near_dedup import near_duplicates
from fundscope.llm.packing import pack_documents
from fundscope.llm.periodic_runs import find_periodic_runs
from fundscope.llm.personal_data import KINDS, described, find_personal_data
from fundscope.llm.quality import judge_quality
from fundscope.llm.sharding import shard_records
from fundscope.llm.simhash_dedup import simhash_groups, with_fingerprints
from fundscope.llm.tables import read_table, stored
from fundscope.session import output_root

SHARDS = 40


def byte_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The byte-level tokenizer's file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, by shared four-word shingles."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint and its group of documents with nearly the same one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    printed = stored(with_fingerprints(docs, width=4).drop("text"), "simhash_dedup")
    return simhash_groups(printed).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one kept of all texts equal to its own but for white space."""
    return (exact_duplicates(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def shard_map_folder(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder with the slot maps of one corpus, under the shared checkpoint folder."""
    return f"{os.path.dirname(output_root(spark, 'shard_map'))}/{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty training shards of near-equal bytes, with each document's place in its shard.

    A later run on the same folder of tables edits the slot map of the earlier one.
    """
    docs = (read_table(spark, tables_dir, "documents")
            .withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))))
    return (shard_records(docs, shard_map_folder(spark, tables_dir), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, freed of three-line passages that occur earlier in the corpus."""
    return (remove_repeated_lines(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "text", "n_lines", "n_removed_lines"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, packed into training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), byte_tokenizer(tokenizer_dir), 2048)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (encode_and_decode(docs, byte_tokenizer(tokenizer_dir))
            .select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, predicted from its text by a model that saw two thirds of the labels."""
    docs = (read_table(spark, tables_dir, "documents")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1))
    field = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), field).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts and verdict."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts by kind, a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(described(F.col("base_spans")), 256).alias("base_sha256"),
                        described(F.col("personal_spans")).alias("spans"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the one repeated most often, and digests of all runs and of the text without them."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    run = "struct<start:long,length:long,period:long>"
    # Whole numbers decide which run repeats most; of equal ones the first stays.
    most = F.reduce("runs", F.lit(None).cast(run), lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
