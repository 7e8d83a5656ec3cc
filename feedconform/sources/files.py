"""Scanning delivered files: XML by row tag, and JSON Lines.

XML files are read as text split on the row tag's end tag, so one large file
is divided among many tasks (the line reader finds record boundaries across
splits), and each element is then parsed on its own: a malformed element
gives one row with NULL children and a non-NULL ``_corrupt_record``, and never
affects the elements after it. An element runs from its start tag to the next
end tag of the row tag. A last element that a file cuts off is malformed too, and an
element within a comment is none.

JSON Lines files are read as text too, one record per non-blank line, so the
same well-formedness rule as validation applies: a line that is not exactly one
JSON object with unique keys (truncated, a top-level array or scalar, a
repeated key) gives NULL fields and a non-NULL ``_corrupt_record``.

Every scan adds ``feed_file``, the name of the file a row came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions import xml as X
from feedconform.functions.coerce import INT_TEXT
from feedconform.operators import validate as V
from feedconform.sources.contracts import Contract

CORRUPT = "_corrupt_record"


def xml_elements(spark: SparkSession, path: str, row_tag: str = "activity", stream: bool = False,
                 files_per_batch: int | None = None) -> DataFrame:
    """One row per ``row_tag`` element of the XML files under ``path``:
    ``feed_file`` and ``xml`` (the element text, start tag to end tag). As a
    stream, ``files_per_batch`` bounds the files each micro-batch reads."""
    # Texts end before the slash of an end tag, so what a file cuts off doesn't end with "<".
    end = f"/{row_tag}>"
    reader = spark.readStream if stream else spark.read
    if stream and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text = reader.option("lineSep", end).format("text").load(path)
    # Up to the start tag, whole comments are skipped; one left open holds the element.
    tag = rf"<{row_tag}[\s>/]"
    start = F.regexp_extract("value", rf"(?s)\A(?:<!--.*?-->|(?!{tag}|<!--).)*+({tag}.*)\z", 1)
    df = text.select(F.col("_metadata.file_name").alias("feed_file"), start.alias("start"))
    whole = F.when(F.endswith("start", F.lit("<")), F.concat("start", F.lit(end))).otherwise(F.col("start"))
    return df.where(F.col("start") != "").select("feed_file", whole.alias("xml"))


def _children(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Decoded child texts of each element; NULL when missing, nested or malformed.

    They leave through a one-row generator, so that a filter on them isn't pushed
    into the scan, where it would parse each element again."""
    staged = V.xml_stage(df, "xml", names, keep)
    return staged.select(F.inline(F.array(F.struct(
        *keep, *[X.child_text(n).alias(n) for n in names],
        F.when(X.malformed(), F.col("__raw")).alias(CORRUPT),
    ))))


def scan_xml(spark: SparkSession, path: str, names: Sequence[str], row_tag: str = "activity") -> DataFrame:
    """XML files to one row per element: feed_file, one text column per child
    name (exact names, '' for empty or self-closing children, NULL for missing
    or nested ones; numbers stay text) and ``_corrupt_record``."""
    return _children(xml_elements(spark, path, row_tag), names, ["feed_file"])


def typed_text(text, spark_type: str):
    """Text read as a contract column type: strings as they are, integers only
    from an optional sign and ASCII digits within range; anything else NULL."""
    if spark_type in ("int", "bigint"):
        return F.when(text.rlike(INT_TEXT), text.try_cast(spark_type))
    if spark_type == "string":
        return text
    return text.try_cast(spark_type)


def scan_xml_typed(spark: SparkSession, path: str, contract: Contract, row_tag: str = "activity") -> DataFrame:
    """XML files with the contract's columns and types. A value that does not
    fit its column type (or a child holding elements where a number belongs)
    becomes NULL, the other fields stay and ``_corrupt_record`` holds the
    element text; a malformed element gives NULL fields and sets it too."""
    elements = xml_elements(spark, path, row_tag)
    staged = V.xml_stage(elements, "xml", contract.names, ["feed_file"])
    texts = staged.select("feed_file", "__raw", X.malformed().alias("__bad"),
                          *[X.child_text(n).alias(f"__c{i}") for i, n in enumerate(contract.names)],
                          *[(X.present(n) & X.is_nested(n)).alias(f"__n{i}") for i, n in enumerate(contract.names)])
    typed, misfit = [], F.lit(False)
    for i, f in enumerate(contract.fields):
        text = F.col(f"__c{i}")
        value = typed_text(text, f.spark_type)
        typed.append(value.alias(f.name))
        if f.spark_type != "string":
            misfit = misfit | (text.isNotNull() & value.isNull()) | F.col(f"__n{i}")
    return texts.select("feed_file", *typed, F.when(F.col("__bad") | misfit, F.col("__raw")).alias(CORRUPT))


def json_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Non-blank lines of the JSON Lines files under ``path``, with
    ``feed_file`` and ``line`` columns."""
    reader = spark.readStream if stream else spark.read
    text = reader.format("text").load(path)
    return text.select(F.col("_metadata.file_name").alias("feed_file"), F.col("value").alias("line")) \
        .where(~F.col("line").rlike(r"^\s*$"))


def scan_json_lines(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """JSON Lines files to one row per non-blank line: feed_file, one text
    column per name (a string as is, a number or boolean as written, NULL for
    null, missing, arrays and objects) and ``_corrupt_record``."""
    rows = V.json_columns(json_lines(spark, path), "line", list(names), ["feed_file"])
    return rows.select("feed_file", *[F.col(f"`{n}`") for n in names],
                       F.when(F.col("__malformed"), F.col("__raw")).alias(CORRUPT))


def scan_json_lines_typed(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """JSON Lines with the contract's columns and types: a string field takes a
    JSON string as is or a number or boolean as written; an integer field takes
    a JSON integer literal within range; anything else is NULL."""
    staged = V.json_stage(json_lines(spark, path), "line", contract.names, ["feed_file"])
    cols = []
    for j, f in enumerate(contract.fields):
        kind, text = F.col(f"__k{j}"), F.col(f"__t{j}")
        if f.spark_type == "string":
            value = F.when(kind.isin("int", "long", "bigint", "double", "boolean", "text"), text)
        elif f.spark_type == "int":
            value = F.when(kind == "int", text.try_cast("int"))
        elif f.spark_type == "bigint":
            value = F.when(kind.isin("int", "long"), text.try_cast("bigint"))
        elif f.spark_type in ("double", "float"):
            value = F.when(kind.isin("int", "long", "bigint", "double"), text.try_cast(f.spark_type))
        elif f.spark_type == "boolean":
            value = F.when(kind == "boolean", text == "true")
        else:
            value = F.lit(None).cast(f.spark_type)
        cols.append(value.alias(f.name))
    return staged.select("feed_file", *cols, F.when(F.col("__malformed"), F.col("__raw")).alias(CORRUPT))


def write_xml_as_json_lines(spark: SparkSession, path: str, out: str, names: Sequence[str],
                            row_tag: str = "activity") -> DataFrame:
    """Convert XML files to JSON Lines, one object per well-formed element,
    written per input file (one ``feed_file=<name>`` folder each) into ``out``,
    replacing earlier output. Returns the rows read back."""
    from feedconform.sources.sinks import JSON_OPTIONS

    rows = scan_xml(spark, path, names, row_tag).where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rows.write.mode("overwrite").options(**JSON_OPTIONS).partitionBy("feed_file").json(out)
    schema = ", ".join([*(f"`{n}` string" for n in names), "feed_file string"])
    back = spark.read.schema(schema).option("basePath", out).json(out)
    return back.select("feed_file", *[F.col(f"`{n}`") for n in names])
