"""Keep the history of each user's description per site.

Every arrival date is loaded in a run of its own, which writes two tables under the
place that the caller names, each into the folder of that date:

* ``records`` - the dated descriptions that arrived;
* ``periods`` - the whole history of every (user, website) pair that they belong to.

The history of a pair is the one that its latest load date holds. So a late record can
split, shorten or extend earlier periods, a run rewrites no other date, and running a
date again replaces what it had written.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedconform.functions.dates import date_of_time
from feedconform.functions.timefmt import utc_date
from feedconform.operators import validate as V
from feedconform.sources import tables as T
from feedconform.sources.contracts import Contract
from feedconform.sources.sinks import remove_own_folder, work_dir

PAIR = ("user", "website")
RECORDS = ("user string, website string, signedInTime string, feed_file string, line_no int, activityTypeDescription string, "
           "load_date date")
PERIODS = "user string, website string, activityTypeDescription string, valid_from string, valid_to string, load_date date"


def periods(records: DataFrame) -> DataFrame:
    """The periods in which each description of a pair was current.

    Of records with the same time, that of the greatest file name and line counts. Equal
    neighbours form one period, which lasts until the next one begins.
    """
    latest = records.groupBy(*PAIR, "signedInTime").agg(
        F.max(F.struct("feed_file", "line_no", "activityTypeDescription")).alias("last")) \
        .select(*PAIR, "signedInTime", F.col("last.activityTypeDescription").alias("activityTypeDescription"))
    in_time = Window.partitionBy(*PAIR).orderBy("signedInTime")
    begins = F.row_number().over(in_time) == 1
    same = F.col("activityTypeDescription").eqNullSafe(F.lag("activityTypeDescription").over(in_time))
    return latest.withColumn("begins", begins | ~same).where("begins").select(
        *PAIR, "activityTypeDescription", F.col("signedInTime").alias("valid_from"), F.lead("signedInTime").over(in_time).alias("valid_to"))


def load_date(lines: DataFrame, contract: Contract, place: str, date: datetime.date) -> None:
    """Add the lines that arrived on the UTC date ``date``, given with ``feed_file``, ``line_no``,
    ``received_at`` and ``line``."""
    spark = lines.sparkSession
    arrived = lines.where(utc_date(F.col("received_at")) == F.lit(date))
    valid = V.filter_valid(V.validate_json(arrived, "line", contract, keep=["feed_file", "line_no"]), contract, ["feed_file", "line_no"])
    valid.where(date_of_time(F.col("signedInTime")).isNotNull() & F.col("user").isNotNull() & F.col("website").isNotNull()) \
        .select(*PAIR, "signedInTime", "feed_file", F.col("line_no").cast("int").alias("line_no"), "activityTypeDescription") \
        .write.mode("overwrite").parquet(f"{place}/records/load_date={date}")

    known = spark.read.schema(RECORDS).parquet(f"{place}/records").where(F.col("load_date") <= F.lit(date))
    touched = known.where(F.col("load_date") == F.lit(date)).select(*PAIR).distinct()
    periods(known.join(touched, [*PAIR], "left_semi")).write.mode("overwrite").parquet(f"{place}/periods/load_date={date}")


def current_history(spark: SparkSession, place: str) -> DataFrame:
    """Every pair's history after all loads."""
    stored = spark.read.schema(PERIODS).parquet(f"{place}/periods")
    last = stored.groupBy(*PAIR).agg(F.max("load_date").alias("load_date"))
    return stored.join(last, [*PAIR, "load_date"]).select(*PAIR, "activityTypeDescription", "valid_from", "valid_to")


def description_history(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Load the whole description feed, one run for each arrival date, and return the history."""
    place = place or work_dir(spark, "description-history")
    lines, contract = T.description_records(spark, folder), T.contract(spark, folder, T.DESCRIPTION_CONTRACT)
    # Copies are dropped once, not again for each date.
    lines, copy = T.dealt_by_date(lines, utc_date(F.col("received_at")), "lines-by-date")
    # One row for each day on which lines arrived.
    for row in lines.select("load_date").distinct().orderBy("load_date").collect():
        load_date(lines.where(F.col("load_date") == F.lit(row.load_date)), contract, place, row.load_date)
    remove_own_folder(spark, copy)
    return current_history(spark, place)
