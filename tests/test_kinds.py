"""Kinds of JSON values, at the integer size boundaries and for every JSON type."""

from pyspark.sql import functions as F

from feedconform.functions.kinds import int_size_sql
from feedconform.operators import validate as V

BOUNDARIES = ["0", "-0", "7", "-7", "999999999", "1000000000", "2147483647", "2147483648", "-2147483648",
              "-2147483649", "9999999999", "123456789012345678", "9223372036854775807", "9223372036854775808",
              "-9223372036854775808", "-9223372036854775809", "99999999999999999999999"]


def _size(text):
    n = int(text)
    if -(2**31) <= n < 2**31:
        return "int"
    return "long" if -(2**63) <= n < 2**63 else "bigint"


def test_integer_literals_are_sized_by_value(spark):
    df = spark.createDataFrame([(v,) for v in BOUNDARIES], "t string")
    got = {r["t"]: r["k"] for r in df.select("t", F.expr(int_size_sql("t")).alias("k")).collect()}
    assert got == {v: _size(v) for v in BOUNDARIES}


def test_every_json_type_has_its_kind(spark):
    values = {"a": "1", "b": "3000000000", "c": "9223372036854775808", "d": "1.5", "e": "1e3", "f": '"x"',
              "g": "true", "h": "null", "i": "[1]", "j": '{"k": 1}'}
    body = "{" + ", ".join(f'"{k}": {v}' for k, v in values.items()) + "}"
    df = spark.createDataFrame([(1, body)], "id int, body string")
    staged = V.json_stage(df, "body", [*values, "missing"], ["id"]).collect()[0]
    kinds = [staged[f"__k{j}"] for j in range(len(values) + 1)]
    assert kinds == ["int", "long", "bigint", "double", "double", "text", "boolean", "null", "array", "object",
                     "missing"]
