"""Record-level transforms: JSON to rows and back, dropped and unknown fields,
contract versions, arrival times and the JSON Lines sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions import kinds as K
from feedconform.functions import xml as X
from feedconform.functions.coerce import sql_str
from feedconform.functions.timefmt import utc_seconds
from feedconform.operators import validate as V
from feedconform.plans import joins
from feedconform.plans.coercion import WELL_FORMED_REQUESTS_SQL
from feedconform.sources import contracts as C
from feedconform.sources import sinks as S
from feedconform.sources import tables as T

# DuckDB SQL stating contract_to_schema's result over the feed_contracts table:
# comment lines dropped, one row per declared field with its branches (null
# left out, an enum as its type name), the widened Spark type and whether a
# default key is present.
CONTRACT_TO_SCHEMA_SQL = r"""
WITH c AS (
  SELECT contract_id, regexp_replace(avsc, '(?m)^[ \t]*//[^\n]*$', '', 'g') AS txt FROM feed_contracts
), f AS (
  SELECT contract_id, txt, unnest(range(CAST(json_array_length(txt, '$.fields') AS BIGINT))) AS i FROM c
), g AS (
  SELECT contract_id, CAST(i + 1 AS INTEGER) AS position, json_extract(txt, '$.fields[' || i || ']') AS fld FROM f
), b AS (
  SELECT contract_id, position, json_extract_string(fld, '$.name') AS field,
         CASE WHEN json_type(fld, '$.type') = 'ARRAY'
              THEN list_transform(range(CAST(json_array_length(fld, '$.type') AS BIGINT)),
                   lambda k: coalesce(json_extract_string(fld, '$.type[' || k || '].type'),
                                 json_extract_string(fld, '$.type[' || k || ']')))
              ELSE [coalesce(json_extract_string(fld, '$.type.type'), json_extract_string(fld, '$.type'))] END AS branches,
         json_exists(fld, '$.default') AS has_default
  FROM g
), a AS (
  SELECT contract_id, position, field, list_filter(branches, lambda x: x <> 'null') AS accepted, has_default FROM b
)
SELECT contract_id, position, field, accepted,
  CASE WHEN len(list_distinct(accepted)) = 0 THEN 'string'
       WHEN len(list_distinct(accepted)) = 1 THEN
         CASE accepted[1] WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'float' THEN 'float'
              WHEN 'double' THEN 'double' WHEN 'boolean' THEN 'boolean' WHEN 'bytes' THEN 'binary' ELSE 'string' END
       WHEN list_sort(list_distinct(accepted)) = ['int', 'long'] THEN 'bigint'
       WHEN list_bool_and(list_transform(accepted, lambda x: x IN ('int', 'long', 'float', 'double'))) THEN 'double'
       ELSE 'string' END AS spark_type,
  has_default
FROM a
"""

# DuckDB SQL stating utc_format's result: the arrival instant as UTC wall-clock
# text to the second.
UTC_FORMAT_SQL = """
SELECT record_id, strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S') AS received_utc
FROM activity_json
"""


# drop_null_nested stated in DuckDB SQL over activity_json and feed_contracts,
# as a check: contract 3's names, in order, whose value is null, an array or an
# object in a well-formed request.
DROPPED_NESTED_SQL = f"""
WITH records AS ({WELL_FORMED_REQUESTS_SQL}),
declared AS (
  SELECT list(field ORDER BY position) AS names FROM ({CONTRACT_TO_SCHEMA_SQL}) WHERE contract_id = 3
)
SELECT record_id,
       list_filter(names, lambda n: coalesce(json_type(body, '$."' || n || '"') IN ('NULL', 'ARRAY', 'OBJECT'),
                                             false)) AS dropped
FROM records, declared
"""

# json_to_rows stated in DuckDB SQL over description_json, as a check.
DESCRIPTION_TEXTS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (feed_file, line_no) feed_file, line_no, line
  FROM description_json
  WHERE trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), checked AS (
  SELECT feed_file, line_no, line,
         CASE WHEN json_valid(line)
              THEN json_type(line) = 'OBJECT' AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
              ELSE false END AS ok
  FROM lines
)
SELECT feed_file, line_no,
  CASE WHEN ok AND json_type(line, '$.user') NOT IN ('NULL', 'ARRAY', 'OBJECT')
       THEN json_extract_string(line, '$.user') END AS "user",
  CASE WHEN ok AND json_type(line, '$.website') NOT IN ('NULL', 'ARRAY', 'OBJECT')
       THEN json_extract_string(line, '$.website') END AS website,
  CASE WHEN ok AND json_type(line, '$.activityTypeDescription') NOT IN ('NULL', 'ARRAY', 'OBJECT')
       THEN json_extract_string(line, '$.activityTypeDescription') END AS activityTypeDescription,
  CASE WHEN ok AND json_type(line, '$.signedInTime') NOT IN ('NULL', 'ARRAY', 'OBJECT')
       THEN json_extract_string(line, '$.signedInTime') END AS signedInTime
FROM checked
"""

def contract_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored contract's column list: position, field, accepted branches,
    Spark type and whether a default is declared."""
    return C.contract_columns(T.contracts(spark, folder))


def utc_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity request's arrival instant as UTC wall-clock text."""
    return T.activity_json(spark, folder).select("record_id", utc_seconds(F.col("received_at")).alias("received_utc"))


def json_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Description line texts parsed into the first description contract's columns."""
    contract = T.contract(spark, folder, T.DESCRIPTION_CONTRACT)
    rows = V.json_columns(T.description_records(spark, folder), "line", contract.names, ["feed_file", "line_no"])
    return rows.select("feed_file", "line_no", *contract.names)


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity element as one JSON object of its children as text."""
    contract = T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT)
    staged = V.xml_stage(T.activity_xml(spark, folder), "xml", contract.names, keep=["element_id"])
    record = F.struct(*[X.child_text(n).alias(n) for n in contract.names])
    return staged.select("element_id", F.when(~X.malformed(), F.to_json(record)).alias("json"))


def drop_unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed activity request with only the first activity contract's
    names kept, values as written (nothing coerced), and the unknown names
    listed in order of appearance."""
    contract = T.contract(spark, folder, T.ACTIVITY_XML_CONTRACT)
    fields = T.activity_json_records(spark, folder).select("record_id", K.json_fields("body").alias("fields")) \
        .where("fields IS NOT NULL")
    declared = f"array({', '.join(sql_str('s' + n) for n in contract.names)})"
    member = f"concat({K.json_source('k')}, ':', {K.json_source('fields[k]')})"
    kept = f"array_join(transform(filter(map_keys(fields), k -> array_contains({declared}, k)), k -> {member}), ',')"
    unknown = f"transform(filter(map_keys(fields), k -> NOT array_contains({declared}, k)), k -> substr(k, 2))"
    return fields.select("record_id", F.expr(f"concat('{{', {kept}, '}}')").alias("kept"), F.expr(unknown).alias("_unmapped"))


def drop_null_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Per well-formed activity request: the richer contract's declared fields
    whose null, array or object value is dropped without rejecting the record."""
    contract = T.contract(spark, folder, T.ACTIVITY_JSON_CONTRACT)
    staged = V.json_stage(T.activity_json_records(spark, folder), "body", contract.names, keep=["record_id"])
    staged = staged.where(~F.col("__malformed"))
    dropped = F.array_compact(F.array(*[
        F.when(F.col(f"__k{j}").isin("null", "array", "object"), F.lit(n)) for j, n in enumerate(contract.names)
    ]))
    return staged.select("record_id", dropped.alias("dropped"))


def contract_version_diff(spark: SparkSession, folder: str, first: int = T.ACTIVITY_XML_CONTRACT,
                          second: int = T.ACTIVITY_JSON_CONTRACT) -> DataFrame:
    """Activity requests whose verdict changes between two activity contracts,
    from one parse of each body."""
    c1, c2 = T.contract(spark, folder, first), T.contract(spark, folder, second)
    v = V.json_verdicts(T.activity_json_records(spark, folder), "body", {"valid_v1": c1, "valid_v2": c2},
                        keep=["record_id"])
    newly = [n for n in c2.names if n not in c1.names]
    newly_col = F.array_compact(F.array(*[F.when(F.array_contains("__keys", n), F.lit(n)) for n in newly])) \
        if newly else F.array().cast("array<string>")
    return v.where(F.col("valid_v1") != F.col("valid_v2")).select(
        "record_id", "valid_v1", "valid_v2", newly_col.alias("newly_unmapped"))


def json_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write valid description records as JSON Lines into one folder twice (the
    second write replaces the first) and read them back."""
    contract = T.contract(spark, folder, T.DESCRIPTION_CONTRACT)
    target = target or S.work_dir(spark, "json-sink")
    valid = joins.valid_descriptions(spark, folder).select(*contract.names)
    S.write_json_lines(valid, target)
    S.write_json_lines(valid, target)
    return spark.read.schema(contract.ddl()).json(target)
