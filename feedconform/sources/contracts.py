"""Avro record contracts that feeds are checked against.

A contract is an Avro record schema stored as text (``feed_contracts.avsc``),
possibly preceded by ``//`` comment lines. Only the field list matters for
validation: each field's name, its position, the branch types its union accepts
and the one Spark column type those branches widen to.

Contracts are tiny, fixed-size metadata. Building a validation plan needs the
field list on the driver, so ``load_contract`` reads one row; the rows of the
feeds themselves never leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Avro primitive branch name -> Spark SQL type name of a single-branch field.
AVRO_TO_SPARK = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "bytes": "binary",
    "enum": "string",
}

NUMERIC_BRANCHES = ("int", "long", "float", "double")


def widen(accepted: tuple[str, ...]) -> str:
    """Spark type of a field whose union accepts ``accepted`` (null left out).

    One branch maps directly; ``int`` with ``long`` gives ``bigint``; any other
    all-numeric mix gives ``double``; every other mix gives ``string``.
    """
    kinds = tuple(dict.fromkeys(accepted))
    if not kinds:
        return "string"
    if len(kinds) == 1:
        return AVRO_TO_SPARK.get(kinds[0], "string")
    if set(kinds) == {"int", "long"}:
        return "bigint"
    if all(k in NUMERIC_BRANCHES for k in kinds):
        return "double"
    return "string"


@dataclass(frozen=True)
class FieldSpec:
    name: str
    position: int
    accepted: tuple[str, ...]
    has_default: bool

    @property
    def spark_type(self) -> str:
        return widen(self.accepted)

    def accepts(self, target: str) -> bool:
        return target in self.accepted


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def ddl(self) -> str:
        """Spark DDL of the declared columns, in contract order."""
        return ", ".join(f"`{f.name}` {f.spark_type}" for f in self.fields)


def strip_comments(text: str) -> str:
    """Drop the ``//`` comment lines that precede a stored schema."""
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("//"))


def _branch_name(branch) -> str:
    if isinstance(branch, str):
        return branch
    if isinstance(branch, dict):
        return str(branch.get("type"))
    return "array" if isinstance(branch, list) else str(branch)


def parse_contract(avsc: str | dict) -> Contract:
    """Parse a record schema (text with optional ``//`` lines, or a dict)."""
    schema = avsc if isinstance(avsc, dict) else json.loads(strip_comments(avsc))
    fields = []
    for pos, fld in enumerate(schema.get("fields", []), start=1):
        typ = fld.get("type")
        branches = typ if isinstance(typ, list) else [typ]
        accepted = tuple(b for b in (_branch_name(x) for x in branches) if b != "null")
        fields.append(FieldSpec(fld["name"], pos, accepted, "default" in fld))
    return Contract(str(schema.get("name", "record")), tuple(fields))


def load_contract(contracts: DataFrame, contract_id: int) -> Contract:
    """Fetch one contract row from a ``feed_contracts`` table and parse it."""
    rows = contracts.where(F.col("contract_id") == contract_id).select("avsc").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one contract with id {contract_id}, found {len(rows)}")
    return parse_contract(rows[0]["avsc"])


def contract_columns(contracts: DataFrame) -> DataFrame:
    """One row per contract and declared field, computed with Spark expressions.

    Columns: contract_id, position, field, accepted (branch types in written
    order, null left out, an enum as 'enum'), spark_type, has_default.
    """
    text = F.regexp_replace("avsc", r"(?m)^[ \t]*//[^\n]*$", "")
    raw_fields = F.from_json(text, "struct<fields: array<string>>").getField("fields")
    exploded = contracts.select(
        F.col("contract_id").cast("int").alias("contract_id"),
        F.posexplode(raw_fields).alias("pos", "fld"),
    )
    typ = F.get_json_object("fld", "$.type")
    branches_raw = F.when(typ.startswith("["), F.from_json(typ, "array<string>")).otherwise(F.array(typ))
    accepted = F.filter(F.transform(branches_raw, _branch_name_expr), lambda b: b != "null")
    return exploded.select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get_json_object("fld", "$.name").alias("field"),
        accepted.alias("accepted"),
        widen_expr(accepted).alias("spark_type"),
        F.array_contains(F.json_object_keys("fld"), "default").alias("has_default"),
    )


def _branch_name_expr(branch: Column) -> Column:
    """A branch is a type name, or an object such as an enum whose ``type`` names it."""
    return F.coalesce(F.get_json_object(branch, "$.type"), branch)


def widen_expr(accepted: Column) -> Column:
    """Column version of ``widen`` over an array of branch names."""
    kinds = F.array_distinct(accepted)
    single = F.element_at(kinds, 1)
    single_type = F.coalesce(
        *[F.when(single == F.lit(k), F.lit(v)) for k, v in AVRO_TO_SPARK.items()], F.lit("string")
    )
    numeric = F.forall(kinds, lambda k: k.isin(*NUMERIC_BRANCHES))
    int_long = (F.size(kinds) == 2) & F.array_contains(kinds, "int") & F.array_contains(kinds, "long")
    return (
        F.when(F.size(kinds) == 0, F.lit("string"))
        .when(F.size(kinds) == 1, single_type)
        .when(int_long, F.lit("bigint"))
        .when(numeric, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def read_contracts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
