"""Joining valid activities to valid descriptions, and what the join yields.

An activity (websiteName, userName) matches a description (website, user) by
exact text; NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions.dates import date_of_time, real_date
from feedconform.operators import join as J
from feedconform.operators import validate as V
from feedconform.plans import feeds
from feedconform.sources import tables as T

ACTIVITY_KEYS = (("websiteName", "website"), ("userName", "user"))

# description_key_conflicts stated in DuckDB SQL over the description_json
# table, as a check. The description contract accepts only strings, and every
# scalar kind converts to a string, so a line is valid exactly when it is one
# JSON object with unique top-level names; null, array and object values are
# dropped.
DISAGREEING_DESCRIPTIONS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (feed_file, line_no) feed_file, line_no, line
  FROM description_json
  WHERE trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), valid AS (
  SELECT line FROM lines
  WHERE CASE WHEN json_valid(line)
             THEN json_type(line) = 'OBJECT'
                  AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
             ELSE false END
), fields AS (
  SELECT
    CASE WHEN json_type(line, '$.user') NOT IN ('NULL', 'ARRAY', 'OBJECT')
         THEN json_extract_string(line, '$.user') END AS usr,
    CASE WHEN json_type(line, '$.website') NOT IN ('NULL', 'ARRAY', 'OBJECT')
         THEN json_extract_string(line, '$.website') END AS website,
    CASE WHEN json_type(line, '$.activityTypeDescription') NOT IN ('NULL', 'ARRAY', 'OBJECT')
         THEN json_extract_string(line, '$.activityTypeDescription') END AS description
  FROM valid
)
SELECT usr AS "user", website,
       list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)) AS descriptions,
       count(*) AS records
FROM fields
WHERE usr IS NOT NULL AND website IS NOT NULL
GROUP BY usr, website
HAVING count(DISTINCT description) >= 2
"""


def valid_activities(spark: SparkSession, folder: str, keep=("element_id",)) -> DataFrame:
    contract = T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT)
    return V.filter_valid(feeds.activity_xml_validate(spark, folder), contract, keep=list(keep))


def valid_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid description records with their origin as desc_file and desc_line."""
    contract = T.contract(spark, folder, T.DESCRIPTION_CONTRACT)
    v = feeds.description_json_validate(spark, folder)
    return V.filter_valid(v, contract, keep=["feed_file", "line_no"]).select(
        F.col("feed_file").alias("desc_file"), F.col("line_no").alias("desc_line"), *contract.names
    )


def left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid activity with each matching valid description (or NULLs)."""
    return J.left_join(valid_activities(spark, folder), valid_descriptions(spark, folder), ACTIVITY_KEYS)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows projected to code and description, duplicates kept."""
    return left_join(spark, folder).select("activityTypeCode", "activityTypeDescription")


def unmatched_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Valid activities that find no description (they export without one)."""
    acts = valid_activities(spark, folder, keep=("element_id", "feed_file"))
    descs = valid_descriptions(spark, folder)
    return J.unmatched(acts, descs, ACTIVITY_KEYS).select("element_id", "feed_file", "userName", "websiteName")


def join_match_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: valid activities, matched, unmatched and joined rows."""
    acts = valid_activities(spark, folder)
    descs = valid_descriptions(spark, folder)
    counts = J.match_counts(acts, descs, ACTIVITY_KEYS, ["websiteName"])
    return counts.select(
        "websiteName",
        F.col("rows").alias("activities"),
        "matched",
        (F.col("rows") - F.col("matched")).alias("unmatched"),
        "joined_rows",
    )


def description_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(user, website) pairs whose valid descriptions disagree.

    ``collect_set`` de-duplicates map-side, so even a pair holding most records
    ships only its few distinct descriptions to the final aggregate.
    """
    descs = valid_descriptions(spark, folder).where(F.col("user").isNotNull() & F.col("website").isNotNull())
    grouped = descs.groupBy("user", "website").agg(
        F.array_sort(F.collect_set("activityTypeDescription")).alias("descriptions"),
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.where(F.size("descriptions") >= 2)


def description_coverage_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per userName of valid activities: activities, the distinct sites they
    were on, the sites with at least one matching valid description, that
    share, and the rows the activities yield in the left join. Heavy accounts
    with many described sites are the ones that multiply join output.

    Both sides are first reduced to one row per (user, site) key with
    map-side partial aggregation, so a hot account costs one row per site in
    the join, not one per activity. A NULL userName is its own group; a NULL
    site is never a site and never matches.
    """
    acts = valid_activities(spark, folder, keep=())
    descs = valid_descriptions(spark, folder)
    per_pair = acts.groupBy("userName", "websiteName").agg(F.count(F.lit(1)).alias("n"))
    described = (descs.where(J.all_present(["user", "website"])).groupBy("user", "website")
                 .agg(F.count(F.lit(1)).alias("m")))
    joined = per_pair.join(described, J.key_condition(per_pair, described, ACTIVITY_KEYS), "left")
    m = F.coalesce(described["m"], F.lit(0))
    site = per_pair["websiteName"]
    counts = joined.groupBy(per_pair["userName"]).agg(
        F.sum("n").cast("bigint").alias("activities"),
        F.count(site).alias("sites"),
        F.count(F.when(m > 0, site)).alias("described_sites"),
        F.sum(per_pair["n"] * F.greatest(m, F.lit(1))).cast("bigint").alias("joined_rows"),
    )
    share = F.when(F.col("sites") > 0, F.col("described_sites") / F.col("sites"))
    return counts.select("userName", "activities", "sites", "described_sites",
                         share.alias("described_share"), "joined_rows")


def activity_join_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid activity with the one description that was current on its date.

    A description counts from the date in its signedInTime on; of several, the one signed
    last, then the one delivered last by file name and line. Texts that are not real dates
    or times never qualify.
    """
    joined = J.join_as_of(
        valid_activities(spark, folder), valid_descriptions(spark, folder), ACTIVITY_KEYS,
        real_date(F.col("loggedInTime")), date_of_time(F.col("signedInTime")),
        order=["signedInTime", "desc_file", "desc_line"], take=["activityTypeDescription", "signedInTime"])
    return joined.select("element_id", "activityTypeCode", "activityTypeDescription", "signedInTime")


def forgiving(text: str) -> Column:
    """A key part without surrounding blanks and line breaks, in lower case."""
    return F.lower(F.btrim(text, F.lit(" \t\r\n")))


def near_miss_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Activity keys without a description that differ from a described key only in letter
    case or surrounding blanks, with the records on either side.

    Both sides are counted per exact key first, so hot keys are single rows in the joins.
    """
    acts = valid_activities(spark, folder, keep=()).where(J.all_present(["userName", "websiteName"])) \
        .groupBy("userName", "websiteName").agg(F.count("*").alias("activities"))
    descs = valid_descriptions(spark, folder).where(J.all_present(["user", "website"])) \
        .groupBy("user", "website").agg(F.count("*").alias("descriptions"))
    near = (forgiving("userName") == forgiving("user")) & (forgiving("websiteName") == forgiving("website"))
    return J.unmatched(acts, descs, ACTIVITY_KEYS).join(descs, near).select(
        "userName", "websiteName", "user", "website", "activities", "descriptions")
