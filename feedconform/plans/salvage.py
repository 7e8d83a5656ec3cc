"""Load XML files of which some broke off in transfer.

Every whole element is kept, a half one never. The place that the caller names gets:

* ``valid`` - the valid whole elements of all files, with the contract's columns;
* ``rest`` - what a file holds of an element without an end tag;
* ``files`` - whether each file was cut off, and its number of whole elements;
* ``again`` - the cut-off files, to request again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.operators import validate as V
from feedconform.sources.contracts import Contract
from feedconform.sources.sinks import remove_own_folder, work_dir


def split_elements(spark: SparkSession, path: str, row_tag: str, root_tag: str) -> tuple[DataFrame, str]:
    """The texts between row end tags, as ``feed_file``, ``xml`` (NULL without a start tag),
    ``whole`` (an end tag follows) and ``closes`` (it holds the root's end tag).

    The reader drops the end tags, also where a file ends right after one. What it read
    of a file then adds up to the file's size; otherwise nothing follows the last text.
    Files must not be compressed, as their size would say nothing. Also returns the folder
    that holds a copy of the texts, for the caller to remove.
    """
    end = f"</{row_tag}>"
    texts = spark.read.option("lineSep", end).format("text").load(path).select(
        F.col("_metadata.file_name").alias("feed_file"), F.col("_metadata.file_size").alias("size"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")).alias("at"),
        "value")
    copy = work_dir(spark, "split-elements")
    texts.write.parquet(copy)
    texts = spark.read.schema(texts.schema).parquet(copy)
    last = texts.groupBy("feed_file").agg(
        F.max("at").alias("last"),
        (F.sum(F.octet_length("value") + len(end)) > F.max("size")).alias("open"))
    start = F.regexp_extract("value", rf"(?s)(<{row_tag}(?:[\s>/]).*)$", 1)
    whole = ~(F.col("open") & (F.col("at") == F.col("last")))
    return texts.join(last, "feed_file").select(
        "feed_file", whole.alias("whole"), F.when(start != "", F.when(whole, F.concat(start, F.lit(end))).otherwise(start)).alias("xml"),
        (~whole & F.col("value").contains(f"</{root_tag}>")).alias("closes")), copy


def salvage_files(spark: SparkSession, path: str, contract: Contract, place: str, row_tag: str = "activity",
                  root_tag: str = "activities") -> DataFrame:
    """Load the files under ``path`` and report on each: ``feed_file``, ``cut_off``, its whole
    ``elements``, the ``valid`` ones among them, and the ``rest`` of a half one."""
    texts, copy = split_elements(spark, path, row_tag, root_tag)
    whole = texts.where("whole AND xml IS NOT NULL")
    V.filter_valid(V.validate_xml(whole, "xml", contract, keep=["feed_file"]), contract, keep=["feed_file"]) \
        .write.mode("overwrite").parquet(f"{place}/valid")
    texts.where("NOT whole AND xml IS NOT NULL").select("feed_file", F.col("xml").alias("rest")) \
        .write.mode("overwrite").parquet(f"{place}/rest")
    files = texts.groupBy("feed_file").agg((~F.bool_or("closes")).alias("cut_off"),
                                           F.count_if(F.col("whole") & F.col("xml").isNotNull()).alias("elements"))
    files.write.mode("overwrite").parquet(f"{place}/files")
    remove_own_folder(spark, copy)

    files = spark.read.parquet(f"{place}/files")
    files.where("cut_off").select("feed_file").write.mode("overwrite").parquet(f"{place}/again")
    valid = spark.read.parquet(f"{place}/valid").groupBy("feed_file").agg(F.count("*").alias("valid"))
    rest = spark.read.parquet(f"{place}/rest")
    return files.join(valid, "feed_file", "left").join(rest, "feed_file", "left").select(
        "feed_file", "cut_off", "elements", F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"), "rest")
