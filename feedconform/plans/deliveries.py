"""Delivery reports on the activity XML feed: re-sent elements and late drops.

Both work per delivered file. They help whoever runs the feed tell a
re-delivery or a late drop from new activity before it distorts counts
downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions.timefmt import utc_date
from feedconform.plans import feeds
from feedconform.sources import tables as T

# A logged-in date as the activity contract's producers write it.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def redelivered_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered activity file: its elements, how many of them repeat the
    exact text of an element first delivered in an earlier file (by arrival
    time, then file name), and how many earlier files those first copies
    came from. Copies within one file are not repeats.

    Element texts are compared by their SHA-256 digest, so the shuffle moves
    32-byte keys rather than whole elements. Elements are counted per text and
    file first, within each task already, so a text that makes a large share of
    all elements has one row per file in the steps that follow.
    """
    elements = T.table(spark, folder, "activity_xml").select(
        "feed_file", "received_at", F.sha2("xml", 256).alias("digest"))
    arrival = F.struct("received_at", "feed_file")
    counted = elements.groupBy("digest", "feed_file", "received_at").agg(F.count("*").alias("n"))
    first = elements.groupBy("digest").agg(F.min(arrival).alias("first"))
    marked = counted.join(first, "digest").select(
        "feed_file", "received_at", "n",
        (F.col("first") < arrival).alias("repeat"),
        F.col("first.feed_file").alias("first_file"),
    )
    return marked.groupBy("feed_file", "received_at").agg(
        F.sum("n").alias("elements"),
        F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).alias("repeated"),
        F.count_distinct(F.when(F.col("repeat"), F.col("first_file"))).alias("earlier_files"),
    )


def late_activity_files(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per delivered activity file: its elements, the valid ones (first
    activity contract), those whose loggedInTime is not a yyyy-MM-dd date,
    and those logged more than ``days`` days before the file's arrival date
    (UTC), with the largest such lag.

    One pass over the validated feed and one grouped aggregate per file; a
    file holding a large share of all elements only ships its per-task
    partial counts.
    """
    v = feeds.activity_xml_validate(spark, folder, keep=("feed_file", "received_at"))
    text = F.col("loggedInTime")
    logged = F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    arrived = utc_date(F.col("received_at"))
    lag = F.date_diff(arrived, logged)
    valid = F.col("_valid")
    return v.groupBy("feed_file", "received_at").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & logged.isNull()).alias("undated"),
        F.count_if(valid & (lag > days)).alias("late"),
        F.max(F.when(valid & (lag > days), lag)).alias("max_lag_days"),
    )
