"""Validated feeds: each delivered record with typed fields and a verdict.

These are the building blocks of every other job: the activity XML feed
against the first activity contract, the description feed against the first
description contract, and the activity JSON feed against the richer activity
contract (or any contract id passed in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions.kinds import json_fields
from feedconform.operators import validate as V
from feedconform.sources import tables as T
from feedconform.sources.sinks import work_dir


# The same list stated in DuckDB SQL over the activity_json table, as a check:
# a body that is not blank and is not valid JSON, not an object, or an object
# whose top-level names repeat.
MALFORMED_BODIES_SQL = r"""
SELECT record_id, channel, body
FROM activity_json
WHERE body IS NOT NULL
  AND trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  AND NOT CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT'
                    AND len(json_keys(body)) = len(list_distinct(json_keys(body)))
               ELSE false END
"""


def activity_xml_validate(spark: SparkSession, folder: str, contract_id: int = T.ACTIVITY_XML_CONTRACT,
                          keep=("element_id", "feed_file"), values: bool = True) -> DataFrame:
    """Every activity XML element validated: element_id, feed_file, the
    contract's fields (unless ``values`` is false), _valid, _issues,
    _unmapped, _raw (the element text)."""
    contract = T.contract(spark, folder, contract_id)
    return V.validate_xml(T.activity_xml(spark, folder), "xml", contract, keep=list(keep), values=values)


def description_json_validate(spark: SparkSession, folder: str, contract_id: int = T.DESCRIPTION_CONTRACT,
                              keep=("feed_file", "line_no"), values: bool = True) -> DataFrame:
    """Every description record validated: feed_file, line_no, fields and verdict."""
    contract = T.contract(spark, folder, contract_id)
    return V.validate_json(T.description_records(spark, folder), "line", contract, keep=list(keep), values=values)


def activity_json_validate(spark: SparkSession, folder: str, contract_id: int = T.ACTIVITY_JSON_CONTRACT,
                           keep=("record_id",), values: bool = True) -> DataFrame:
    """Every activity JSON request with a body validated: record_id, fields and verdict."""
    contract = T.contract(spark, folder, contract_id)
    return V.validate_json(T.activity_json_records(spark, folder), "body", contract, keep=list(keep),
                           values=values)


def validate_records(spark: SparkSession, folder: str,
                     contract_id: int = T.ACTIVITY_DRAFT_CONTRACT) -> DataFrame:
    """Activity JSON requests against a contract with multi-branch unions."""
    return activity_json_validate(spark, folder, contract_id)


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid activity elements with element_id and the declared columns only."""
    contract = T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT)
    return V.filter_valid(activity_xml_validate(spark, folder), contract, keep=["element_id"])


def reject_records(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid activity elements with their error line (messages || payload)."""
    return V.reject_records(activity_xml_validate(spark, folder), keep=["element_id"])


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` valid activity elements by element_id, for inspection.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps only its n
    smallest rows, so only n rows per task reach the final merge.
    """
    return filter_valid(spark, folder).orderBy("element_id").limit(n)


def clean_json(spark: SparkSession, folder: str) -> DataFrame:
    """Valid activity JSON records as flat JSON of their coerced declared fields."""
    contract = T.contract(spark, folder, T.ACTIVITY_JSON_CONTRACT)
    return V.clean_json(activity_json_validate(spark, folder), contract, keep=["record_id"])


def record_issues(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue found in the activity JSON feed, fatal or not."""
    v = activity_json_validate(spark, folder)
    return v.select("record_id", F.explode("_issues").alias("i")).select(
        "record_id",
        F.col("i.field").alias("field"),
        F.col("i.kind").alias("kind"),
        F.col("i.reason").alias("reason"),
        F.col("i.fatal").alias("fatal"),
        F.col("i.value").alias("value"),
    )


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Activity JSON requests whose body is not one well-formed JSON object."""
    df = T.activity_json_records(spark, folder)
    return df.where(json_fields("body").isNull()).select("record_id", "channel", "body")


def stored(validated: DataFrame, name: str) -> DataFrame:
    """Write valid records to a table and rejected ones to a quarantine, in one pass.

    They are the folders ``_valid=true`` and ``_valid=false`` of the run's own work
    folder. Returns all records, read back from both.
    """
    spark, folder = validated.sparkSession, work_dir(validated.sparkSession, name)
    validated.write.partitionBy("_valid").parquet(folder)
    return spark.read.schema(validated.schema).parquet(folder).select(validated.columns)


def store_activity_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the activity XML feed and keep both verdicts as tables."""
    return stored(activity_xml_validate(spark, folder), "activity-xml")


def store_description_json(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the description feed and keep both verdicts as tables."""
    return stored(description_json_validate(spark, folder), "description-json")


def store_activity_json(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the activity JSON feed and keep both verdicts as tables."""
    return stored(activity_json_validate(spark, folder), "activity-json")
