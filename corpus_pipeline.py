"""Turn the raw ``documents`` table into packed training sequences.

Five stages run in order: quality rules, removal of repeated lines, removal of
near-duplicates, benchmark decontamination and packing. The result of each
stage is written as Parquet and read back as the input of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.contamination import benchmark_leaks
from feedconform.llm.near_duplicates import near_duplicates
from feedconform.llm.packing import pack_documents, vocabulary_path
from feedconform.llm.quality import clean_documents
from feedconform.llm.repeated_lines import drop_repeated_lines
from feedconform.llm.staging import documents, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the boilerplate lines of the others."""
    return clean_documents(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds. A document that loses every
    line stays, with an empty text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return drop_repeated_lines(docs, carry=others).select("carried.*", F.col("kept_text").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
