"""Profiles of the feeds: verdict counts, issue reasons, unknown names, kinds, schemas.

All of them are grouped aggregations over validated feeds. Each aggregate runs
a partial step on the map side, so a hot source file or channel only ships its
per-task partial counts through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions import kinds as K
from feedconform.operators import validate as V
from feedconform.plans import coercion as C
from feedconform.plans import feeds
from feedconform.sources import tables as T

FEED_XML, FEED_DESC, FEED_JSON = "activity_xml", "description_json", "activity_json"


def validated_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The three validated feeds with common columns: feed, source, received_at
    and the verdict columns. The source is the delivered file, or the channel
    for the activity JSON feed."""
    xml = feeds.activity_xml_validate(spark, folder, keep=("feed_file", "received_at"), values=False)
    desc = feeds.description_json_validate(spark, folder, keep=("feed_file", "received_at"), values=False)
    js = feeds.activity_json_validate(spark, folder, keep=("channel", "received_at"), values=False)
    cols = ["_valid", "_issues", "_unmapped"]
    return [
        xml.select(F.lit(FEED_XML).alias("feed"), F.col("feed_file").alias("source"), "received_at", *cols),
        desc.select(F.lit(FEED_DESC).alias("feed"), F.col("feed_file").alias("source"), "received_at", *cols),
        js.select(F.lit(FEED_JSON).alias("feed"), F.col("channel").alias("source"), "received_at", *cols),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and source: records, valid, rejected, malformed, with_unmapped."""
    v = _union(validated_feeds(spark, folder))
    only_malformed = (~F.col("_valid")) & F.forall("_issues", lambda i: i.getField("reason") == V.MALFORMED)
    return v.groupBy("feed", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_if(~F.col("_valid")).alias("rejected"),
        F.count_if(only_malformed & (F.size("_issues") > 0)).alias("malformed"),
        F.count_if(F.size("_unmapped") > 0).alias("with_unmapped"),
    )


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, field, reason and fatal: the records carrying such an issue."""
    v = _union(validated_feeds(spark, folder))
    kinds = F.array_distinct(F.transform("_issues", lambda i: F.struct(
        i.getField("field").alias("field"), i.getField("reason").alias("reason"),
        i.getField("fatal").alias("fatal"))))
    exploded = v.select("feed", F.explode(kinds).alias("i"))
    return exploded.groupBy("feed", F.col("i.field").alias("field"), F.col("i.reason").alias("reason"),
                            F.col("i.fatal").alias("fatal")).agg(F.count(F.lit(1)).alias("records"))


def _unmapped_names(spark: SparkSession, folder: str) -> DataFrame:
    """feed, source, received_at and field: one row per unknown name of each
    record, with the names found as validation finds them but no value
    conformed."""
    keep = ["feed_file", "received_at"]
    xml = V.xml_unmapped(T.activity_xml(spark, folder), "xml",
                         T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT), keep)
    desc = V.json_unmapped(T.description_records(spark, folder), "line",
                           T.contract(spark, folder, T.DESCRIPTION_CONTRACT), keep)
    js = V.json_unmapped(T.activity_json_records(spark, folder), "body",
                         T.contract(spark, folder, T.ACTIVITY_JSON_CONTRACT), ["channel", "received_at"])
    frames = [
        xml.select(F.lit(FEED_XML).alias("feed"), F.col("feed_file").alias("source"), "received_at", "_unmapped"),
        desc.select(F.lit(FEED_DESC).alias("feed"), F.col("feed_file").alias("source"), "received_at", "_unmapped"),
        js.select(F.lit(FEED_JSON).alias("feed"), F.col("channel").alias("source"), "received_at", "_unmapped"),
    ]
    return _union(frames).select("feed", "source", "received_at", F.explode("_unmapped").alias("field"))


def unmapped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the distinct input field names its contract does not declare."""
    return _unmapped_names(spark, folder).select("feed", "field").distinct()


def unmapped_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and unknown name: records, sources, first and last arrival."""
    names = _unmapped_names(spark, folder)
    return names.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source").alias("sources"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# observed_field_kinds stated in DuckDB SQL over the activity_json table, as a check.
OBSERVED_KINDS_SQL = f"""
WITH records AS ({C.WELL_FORMED_REQUESTS_SQL}),
pairs AS (SELECT body, unnest(json_keys(body)) AS field FROM records),
typed AS (
  SELECT field, json_type(body, '$."' || field || '"') AS jt,
         json_extract_string(body, '$."' || field || '"') AS txt
  FROM pairs
)
SELECT field, {C.VALUE_KIND_SQL} AS kind, count(*) AS records
FROM typed GROUP BY ALL
"""


def observed_field_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """How often each top-level field of the activity JSON feed arrives with
    each JSON kind (int, long, bigint, double, boolean, text, null, array, object)."""
    fields = T.activity_json_records(spark, folder).select(F.explode(K.json_fields("body")).alias("name", "value"))
    return fields.select(F.expr("substr(name, 2)").alias("field"), F.expr(K.kind_sql("true", "value")).alias("kind")) \
        .groupBy("field", "kind").agg(F.count(F.lit(1)).alias("records"))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One Spark type per top-level field of the activity JSON feed.

    The types of a field's values are merged by a distributed aggregation.
    Integers beyond 64 bits count as double, mixed kinds and fields that are always
    null as string. Names are compared exactly. A nested object that repeats a key
    has no type of its own and adds nothing.
    """
    fields = T.activity_json_records(spark, folder).select(F.explode(K.json_fields("body")).alias("name", "value"))
    merged = fields.groupBy(F.expr("substr(name, 2)").alias("field")).agg(
        F.expr(f"schema_of_variant_agg(try_parse_json({K.json_source('value')}))").alias("type"))
    return merged.select("field", _spark_type("type").alias("inferred_type"))


def _spark_type(name: str) -> Column:
    """A variant's type name as that of the column that would hold it."""
    text = F.col(name)
    for pattern, spark_type in ((r"\bDECIMAL\(\d+,\s*\d+\)", "double"), (r"\b(?:VARIANT|VOID)\b", "string"), (r"\bOBJECT<", "struct<"),
                                (r"\bARRAY<", "array<"), (r"\bSTRING\b", "string"), (r"\bBIGINT\b", "bigint"),
                                (r"\bDOUBLE\b", "double"), (r"\bBOOLEAN\b", "boolean"), (": ", ":"), (", ", ",")):
        text = F.regexp_replace(text, pattern, spark_type)
    return text
