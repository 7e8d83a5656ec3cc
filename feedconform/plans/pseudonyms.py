"""Hand the feeds to analysts under pseudonyms instead of user names.

A pseudonym is a keyed digest (HMAC-SHA-256) of the exact name. Equal names get the
same one in both feeds and in every later run with the same secret, so the feeds still
join; without the secret nobody can compute a pseudonym from a name.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.plans import joins
from feedconform.sources.sinks import work_dir

PUBLISHED = ("feed_file string, ref bigint, pseudonym string, website string, activityTypeCode int, number_of_views int, "
             "activityTypeDescription string, feed string")


def pseudonym(name: Column, secret: bytes) -> Column:
    """The pseudonym of each name; NULL for NULL. The secret travels inside the function,
    not as a literal, so it doesn't show in query plans or event logs."""
    @F.pandas_udf("string")
    def keyed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: hmac.digest(secret, n.encode("utf-8", "surrogatepass"), "sha256").hex(), na_action="ignore")
    return keyed(name)


def feeds_pseudonymise(spark: SparkSession, folder: str, secret: bytes | None = None, place: str | None = None) -> DataFrame:
    """Write the valid records of both feeds without names and payloads, one folder per feed.

    Pass the same ``secret`` to keep pseudonyms over several runs. Without one, a random
    secret serves this run alone and is then forgotten.
    """
    secret, place = secret or secrets.token_bytes(32), place or work_dir(spark, "pseudonymised-feeds")
    activities = joins.valid_activities(spark, folder, keep=("element_id", "feed_file")).select(
        F.lit("activity").alias("feed"), "feed_file", F.col("element_id").cast("bigint").alias("ref"),
        F.col("userName").alias("name"), F.col("websiteName").alias("website"), "activityTypeCode", "number_of_views")
    descriptions = joins.valid_descriptions(spark, folder).select(
        F.lit("description").alias("feed"), F.col("desc_file").alias("feed_file"), F.col("desc_line").cast("bigint").alias("ref"),
        F.col("user").alias("name"), "website", "activityTypeDescription")
    both = activities.unionByName(descriptions, allowMissingColumns=True)
    both.withColumn("pseudonym", pseudonym(F.col("name"), secret)).drop("name") \
        .write.mode("overwrite").partitionBy("feed").parquet(place)
    return spark.read.schema(PUBLISHED).parquet(place).select(
        "feed", "feed_file", "ref", "pseudonym", "website", "activityTypeCode", "number_of_views", "activityTypeDescription")
