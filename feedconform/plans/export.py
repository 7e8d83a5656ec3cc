"""The whole job: validate both feeds, left-join the valid records and export.

``run_export`` validates the activity XML feed (first activity contract) and
the description feed (first description contract), keeps the valid records,
left-joins them on site and user and delivers activityTypeCode with
activityTypeDescription as one JSON Lines file, NULL descriptions omitted.

``run_with_quarantine`` does the same and also keeps what it rejects: the
validated feeds are written once as Parquet tables in the run's work folder
(this cuts the lineage, so a lost executor recomputes from the table and not
from the raw feeds), valid rows feed the join, rejected rows go to a
quarantine folder with their reasons and untouched payload, and unknown field
names are reported per feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.operators import join as J
from feedconform.operators import validate as V
from feedconform.plans import feeds
from feedconform.plans.joins import ACTIVITY_KEYS
from feedconform.sources import files
from feedconform.sources import sinks as S
from feedconform.sources import tables as T
from feedconform.sources.contracts import Contract

EXPORT_SCHEMA = "activityTypeCode int, activityTypeDescription string"
QUARANTINE_SCHEMA = ("feed string, feed_file string, ref bigint, payload string, "
                     "reasons array<string>, message string")


def joined_codes(activities: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Code and description of each (valid activity, matching description) pair,
    or of each unmatched valid activity with a NULL description."""
    return J.left_join(activities, descriptions, ACTIVITY_KEYS).select(
        "activityTypeCode", "activityTypeDescription")


def export_result(spark: SparkSession, folder: str) -> DataFrame:
    acts = V.filter_valid(feeds.activity_xml_validate(spark, folder, keep=()),
                          T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT))
    descs = V.filter_valid(feeds.description_json_validate(spark, folder, keep=()),
                           T.contract(spark, folder, T.DESCRIPTION_CONTRACT))
    return joined_codes(acts, descs)


def run_export(spark: SparkSession, folder: str, target: str) -> str:
    """Run the job on feed tables and publish its result as the single file ``target``."""
    return S.export_single_file(export_result(spark, folder), target)


def export_files(spark: SparkSession, xml_path: str, json_path: str, xml_contract: Contract, json_contract: Contract,
                 keys: Sequence[tuple[str, str]], columns: Sequence[str], target: str,
                 row_tag: str = "activity") -> str:
    """Run the job on delivered files: XML elements by ``row_tag`` and JSON Lines.

    Both are validated against their contracts; the valid records are left-joined on
    ``keys`` (pairs of an XML and a JSON field) and ``columns`` of the result go to the
    single JSON Lines file ``target``.
    """
    left = V.validate_xml(files.xml_elements(spark, xml_path, row_tag), "xml", xml_contract)
    right = V.validate_json(files.json_lines(spark, json_path), "line", json_contract)
    joined = J.left_join(V.filter_valid(left, xml_contract), V.filter_valid(right, json_contract), keys)
    return S.export_single_file(joined.select(*columns), target)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).json(target)


def activity_join_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the whole job and return the exported rows read back from the file."""
    work = S.work_dir(spark, "activity-join-export")
    target = target or f"{work}/out/activity_descriptions.jsonl"
    run_export(spark, folder, target)
    return read_export(spark, target)


def single_file_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the joined result to one named file twice (the second replaces the
    first) and return the rows read back from it."""
    work = S.work_dir(spark, "single-file-export")
    target = target or f"{work}/out/activity_descriptions.jsonl"
    # Validated and joined once, as both exports deliver the same rows.
    export_result(spark, folder).write.parquet(f"{work}/joined")
    result = spark.read.schema(EXPORT_SCHEMA).parquet(f"{work}/joined")
    S.export_single_file(result, target)
    S.export_single_file(result, target)
    S.remove_own_folder(spark, f"{work}/joined")
    return read_export(spark, target)


def quarantine_rows(activity: DataFrame, description: DataFrame) -> DataFrame:
    """Rejected records of both feeds: feed, feed_file, ref, payload, reasons, message."""
    def rows(v: DataFrame, feed: str, ref: str) -> DataFrame:
        return V.rejected(v).select(
            F.lit(feed).alias("feed"), "feed_file", F.col(ref).cast("bigint").alias("ref"),
            F.col("_raw").alias("payload"), V.fatal_reasons(F.col("_issues")).alias("reasons"),
            V.error_message(F.col("_issues")).alias("message"),
        )
    return rows(activity, "activity", "element_id").unionByName(rows(description, "description", "line_no"))


def unmapped_report(activity: DataFrame, description: DataFrame) -> DataFrame:
    """Unknown field names per feed with the number of records carrying each."""
    def names(v: DataFrame, feed: str) -> DataFrame:
        return v.select(F.lit(feed).alias("feed"), F.explode("_unmapped").alias("field"))
    both = names(activity, "activity").unionByName(names(description, "description"))
    return both.groupBy("feed", "field").agg(F.count(F.lit(1)).alias("records"))


def run_with_quarantine(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Run the job, keeping rejected records and unknown names. Returns the paths
    of the export file, the quarantine folder, the unmapped report, and the
    validated tables."""
    paths = {
        "activity_table": f"{out}/validated/activity",
        "description_table": f"{out}/validated/description",
        "export": f"{out}/export/activity_descriptions.jsonl",
        "quarantine": f"{out}/quarantine",
        "unmapped": f"{out}/unmapped",
    }
    act_contract = T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT)
    desc_contract = T.contract(spark, folder, T.DESCRIPTION_CONTRACT)
    feeds.activity_xml_validate(spark, folder).write.mode("overwrite").parquet(paths["activity_table"])
    feeds.description_json_validate(spark, folder).write.mode("overwrite").parquet(paths["description_table"])
    act = spark.read.parquet(paths["activity_table"])
    desc = spark.read.parquet(paths["description_table"])
    result = joined_codes(V.filter_valid(act, act_contract), V.filter_valid(desc, desc_contract))
    S.export_single_file(result, paths["export"])
    S.write_json_lines(quarantine_rows(act, desc), paths["quarantine"])
    S.write_json_lines(unmapped_report(act, desc), paths["unmapped"])
    return paths


def activity_join_export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job with a quarantine and return the quarantined records."""
    paths = run_with_quarantine(spark, folder, S.work_dir(spark, "activity-join-quarantine"))
    q = spark.read.schema(QUARANTINE_SCHEMA).json(paths["quarantine"])
    return q.select("feed", "feed_file", "ref", "payload", "reasons")
