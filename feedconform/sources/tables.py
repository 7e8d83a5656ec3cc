"""The feed tables as delivered, read from a folder of Parquet files.

* ``activity_xml`` - one row per ``<activity>`` element of a delivered file;
* ``activity_json`` - one row per JSON request from apps and partners;
* ``description_json`` - one row per line of a delivered JSON Lines file;
* ``feed_contracts`` - the Avro contracts the feeds are checked against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.sources.contracts import Contract, load_contract
from feedconform.sources.sinks import modified_at, work_dir

# Which stored contract each feed is checked against by default.
ACTIVITY_XML_CONTRACT = 1
DESCRIPTION_CONTRACT = 2
ACTIVITY_JSON_CONTRACT = 3
ACTIVITY_DRAFT_CONTRACT = 5

BLANK = r"^\s*$"


# Session setting: the partitions that feeds are dealt to before validation. Unset,
# the splits of the scan are kept. It helps where a feed lies in a few large row
# groups, since validating a record costs far more than reading it.
INPUT_PARTITIONS = "feedconform.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def activity_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered activity element; re-delivered copies count again."""
    return spread(table(spark, folder, "activity_xml"))


def activity_json(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "activity_json")


def activity_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that carry a body; a NULL or blank body is no record."""
    df = activity_json(spark, folder)
    return spread(df.where(F.col("body").isNotNull() & ~F.col("body").rlike(BLANK)))


def description_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "description_json")


def description_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per delivered (feed_file, line_no); ingest replays stored some
    lines twice as exact copies. Blank lines are no record.

    Copies are dropped by (feed_file, line_no), already within each task; each key
    has at most a few copies, so it has no hot group whatever the feed's size.
    """
    df = description_lines(spark, folder).where(~F.col("line").rlike(BLANK))
    return df.dropDuplicates(["feed_file", "line_no"])


def dealt_by_date(df: DataFrame, date: Column, name: str) -> tuple[DataFrame, str]:
    """A copy of ``df`` with one folder for each ``date`` in its column ``load_date``, so that
    a load of one date reads only what belongs to it. Also returns the copy's own folder,
    for the caller to remove."""
    spark, folder = df.sparkSession, work_dir(df.sparkSession, name)
    dated = df.withColumn("load_date", date)
    dated.write.partitionBy("load_date").parquet(folder)
    return spark.read.schema(dated.schema).parquet(folder), folder


def contracts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_contracts")


# Parsed contracts by (path and time of the contract table, contract_id), so that a
# job that validates several feeds reads each contract once and a table that was
# replaced in place is read again.
_CONTRACTS: dict[tuple[str, int, int], Contract] = {}


def contract(spark: SparkSession, folder: str, contract_id: int) -> Contract:
    path = f"{folder.rstrip('/')}/feed_contracts.parquet"
    key = (path, modified_at(spark, path), int(contract_id))
    if key not in _CONTRACTS:
        _CONTRACTS[key] = load_contract(contracts(spark, folder), contract_id)
    return _CONTRACTS[key]
