"""Publish several tables in one place so that readers always see one state of all.

Every publication writes its tables into a folder of its own. A small file named
``current`` then points to that folder, and is replaced in one step once all tables
are complete. A run that fails before that leaves the previous publication in force.
Earlier folders stay until whoever owns the place removes them, as jobs may still
be reading from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.operators import validate as V
from feedconform.sources.contracts import Contract
from feedconform.sources.sinks import export_single_file, remove_own_folder, work_dir


def publish_tables(tables: dict[str, DataFrame], place: str) -> None:
    """Write all ``tables`` and make them the current ones of ``place`` together."""
    spark, run = next(iter(tables.values())).sparkSession, f"run-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{place}/{run}/{name}")
    export_single_file(spark.createDataFrame([(run,)], "run string"), f"{place}/current")


def published_table(spark: SparkSession, place: str, name: str) -> DataFrame:
    """A table of the current publication."""
    run = spark.read.schema("run string").json(f"{place}/current").first().run
    return spark.read.parquet(f"{place}/{run}/{name}")


def verdict_tables(validated: DataFrame, contract: Contract) -> dict[str, DataFrame]:
    """Valid records with exactly the contract's fields; of rejected ones the payload and
    the distinct reasons."""
    return {"valid": V.filter_valid(validated, contract),
            "rejected": V.rejected(validated).select(F.col("_raw").alias("payload"),
                                                     V.fatal_reasons(F.col("_issues")).alias("reasons"))}


def publish_feeds(feeds: dict[str, tuple[DataFrame, Contract]], place: str) -> None:
    """Publish ``<feed>_valid`` and ``<feed>_rejected`` of each validated feed.

    Each feed is validated once; both of its tables are taken from a copy of the result.
    """
    tables, copies = {}, []
    for feed, (validated, contract) in feeds.items():
        spark, copy = validated.sparkSession, work_dir(validated.sparkSession, f"publish-{feed}")
        validated.write.parquet(copy)
        copies.append(copy)
        checked = spark.read.schema(validated.schema).parquet(copy)
        tables |= {f"{feed}_{name}": table for name, table in verdict_tables(checked, contract).items()}
    publish_tables(tables, place)
    for copy in copies:
        remove_own_folder(spark, copy)


def published_feeds(spark: SparkSession, place: str, feeds: list[str]) -> DataFrame:
    """All records of the current publication, with ``feed`` and ``valid`` telling their table."""
    def rows(feed: str, valid: bool) -> DataFrame:
        marks: list[Column] = [F.lit(feed).alias("feed"), F.lit(valid).alias("valid")]
        return published_table(spark, place, f"{feed}_{'valid' if valid else 'rejected'}").select(*marks, "*")

    # Valid tables first, so that payload and reasons come last.
    parts = [rows(feed, valid) for valid in (True, False) for feed in feeds]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    return both
