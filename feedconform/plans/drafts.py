"""Find out what an XML feed holds before any contract names its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions import xml as X
from feedconform.functions.coerce import branch_arm
from feedconform.operators import validate as V
from feedconform.sources import files
from feedconform.sources.sinks import remove_own_folder, work_dir

NUMBERS = ("int", "long", "double")


def found_children(spark: SparkSession, path: str, row_tag: str = "activity") -> DataFrame:
    """``feed_file`` and ``children`` of every well-formed element of the XML files under ``path``."""
    staged = V.xml_stage(files.xml_elements(spark, path, row_tag), "xml", ["_"], ["feed_file"])
    # The generator keeps the filter from being pushed into the scan, where it would parse again.
    return staged.select(F.inline(F.array(F.struct("feed_file", X.children().alias("children"))))).where("children IS NOT NULL")


def draft_contract(elements: DataFrame) -> DataFrame:
    """The fields that would accept every element of ``found_children``.

    One row per child name: how many children have it, how many of them hold elements,
    how many of the others' texts each number type takes, and the narrowest type that
    takes them all. Counts are added up within each task first, so only one row per task
    and name is shuffled.
    """
    child = elements.select(F.explode("children").alias("c")).select("c.*")
    fits = {t: F.coalesce(F.expr(branch_arm("text", t, "text", None).ok), F.lit(False)) for t in NUMBERS}
    counts = child.groupBy(F.col("name").alias("field")).agg(
        F.count("*").alias("children"), F.count_if("nested").alias("nested"),
        *[F.count_if(ok & ~F.col("nested")).alias(f"{t}_fits") for t, ok in fits.items()])
    texts = F.col("children") - F.col("nested")
    accepted = F.coalesce(*[F.when((texts > 0) & (F.col(f"{t}_fits") == texts), t) for t in NUMBERS], F.lit("string"))
    return counts.select("field", accepted.alias("accepted"), "children", "nested", *[f"{t}_fits" for t in NUMBERS])


def _first_text(name: str) -> Column:
    return F.try_element_at(F.filter("children", lambda c: c["name"] == name), F.lit(1))["text"]


def write_found_columns(elements: DataFrame, names: list[str], place: str) -> None:
    """Write the elements with one text column per name, the first child of that name in each.

    Tables don't tell names apart by case, so a name that differs from an earlier one only
    in case gets a number: ``UserName_2`` beside ``userName``.
    """
    taken: set[str] = {"feed_file"}
    columns = []
    for name in sorted(names):
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns.append(_first_text(name).alias(column))
    elements.select("feed_file", *columns).write.mode("overwrite").parquet(place)


def scan_unknown_xml(spark: SparkSession, path: str, place: str, row_tag: str = "activity") -> DataFrame:
    """Read XML files of which no column is known: write their elements as a table to
    ``place`` and return the drafted contract fields."""
    # Parsed once: the names must be known before the table can be written.
    copy = work_dir(spark, "found-children")
    found_children(spark, path, row_tag).write.parquet(copy)
    elements = spark.read.parquet(copy)
    draft = draft_contract(elements)
    # One row per child name.
    rows = draft.collect()
    write_found_columns(elements, [r.field for r in rows], place)
    remove_own_folder(spark, copy)
    return spark.createDataFrame(rows, draft.schema)
