"""Intermediate tables of multi-step jobs.

A step whose result is read more than once is written as Parquet into the
shared work folder, which also cuts its lineage: when an executor is lost, only
the step that was running is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedconform.sources.sinks import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a frame that reads the written copy."""
    spark = df.sparkSession
    folder = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of corpus tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def exchange_parts(spark: SparkSession) -> int:
    """How many parts packed runs are dealt to: the session's shuffle partitions,
    which is the setting that is sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
