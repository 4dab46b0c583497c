"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes each result to shared storage before the next stage reads it, so a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.llm.exact_dedup import drop_exact_duplicates
from fundscope.llm.near_dedup import near_duplicates
from fundscope.llm.packing import pack_documents
from fundscope.llm.personal_data import redact_personal_data
from fundscope.llm.quality import keep_good_documents
from fundscope.llm.queries import byte_tokenizer
from fundscope.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return keep_good_documents(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return near_duplicates(docs).where("kept").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redact_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in training sequences of 2048 tokens."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
