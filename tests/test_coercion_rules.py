"""Each kind against each target, from hand-built JSON records."""

import math

import pytest

from feedconform.operators import validate as V
from feedconform.sources.contracts import parse_contract


def contract_of(**fields):
    return parse_contract({"name": "T", "type": "record",
                           "fields": [{"name": n, "type": ["null", *t]} for n, t in fields.items()]})


def run(spark, literal, accepted):
    c = contract_of(v=accepted)
    df = spark.createDataFrame([(1, '{"v": %s}' % literal)], "id int, body string")
    row = V.validate_json(df, "body", c, ["id"]).collect()[0]
    return row["v"], row["_valid"], [(i["reason"], i["fatal"]) for i in row["_issues"]]


CASES = [
    ("7", ["int"], 7, True),
    ("7", ["double"], 7.0, True),
    ("16777217", ["float"], 16777216.0, True),
    ("7", ["string"], "7", True),
    ("7", ["boolean"], None, True),
    ("3000000000", ["int", "long"], 3000000000, True),
    ("2147483648", ["int"], 2147483647, True),
    ("-2147483649", ["int"], -2147483648, True),
    ("3000000000", ["int", "double"], 2147483647.0, True),
    ("3000000000", ["boolean"], None, False),
    ("9223372036854775808", ["string"], "9223372036854775808", True),
    ("9223372036854775808", ["int"], None, True),
    ("99999999999999999999999", ["double"], 1e23, True),
    ("2.9", ["int"], 2, True),
    ("-2.9", ["int"], -2, True),
    ("1e20", ["int", "long"], 2147483647, True),
    ("1e20", ["int"], 2147483647, True),
    ("1e20", ["long"], 9223372036854775807, True),
    ("1.0", ["boolean"], None, False),
    ("1e20", ["string"], "1.0E20", True),
    ("12.5", ["string"], "12.5", True),
    ("3.0", ["string"], "3.0", True),
    ("true", ["string"], "true", True),
    ("true", ["int"], None, False),
    ('"007"', ["int", "string"], "007", True),
    ('"a\\"b"', ["string"], 'a"b', True),
    ('" 7 "', ["double"], 7.0, True),
    ('"inf"', ["double"], None, False),
    ('"007"', ["int"], 7, True),
    ('"+7"', ["int"], 7, True),
    ('" 7 "', ["int"], None, False),
    ('"2.9"', ["int"], None, False),
    ('""', ["int"], None, False),
    ('"abc"', ["int"], None, False),
    ('"3000000000"', ["int", "long"], None, False),
    ('"3000000000"', ["long"], 3000000000, True),
    ('"TRUE"', ["boolean"], True, True),
    ('"yes"', ["boolean"], False, True),
    ('"1"', ["boolean"], False, True),
    ('" true"', ["boolean"], False, True),
    ('"A"', [{"type": "enum", "name": "E", "symbols": ["A"]}], None, False),
    ('"A"', ["bytes"], None, False),
    ('"١٢"', ["int"], None, False),
    ('"12"', ["double", "long"], 12.0, True),
    ("4.9", ["string", "int"], "4", True),
    ("3000000000", ["string", "int"], "2147483647", True),
    ("true", ["boolean", "string"], "true", True),
    ("null", ["int"], None, True),
    ("[1]", ["int"], None, True),
    ('{"b": 1}', ["string"], None, True),
]


@pytest.mark.parametrize("literal,accepted,value,valid", CASES)
def test_rule(spark, literal, accepted, value, valid):
    got, ok, _ = run(spark, literal, accepted)
    if isinstance(value, float) and got is not None:
        assert math.isclose(got, value, rel_tol=1e-12)
    else:
        assert got == value
    assert ok is valid


def test_union_order_never_matters(spark):
    for literal in ["4.9", "3000000000", '"12"', "true", '"x"']:
        a = run(spark, literal, ["string", "int"])
        b = run(spark, literal, ["int", "string"])
        assert a == b


def test_int_without_target_is_kept_valid_with_a_non_fatal_issue(spark):
    value, valid, issues = run(spark, "7", ["boolean"])
    assert value is None and valid and issues == [("type_mismatch", False)]


def test_failed_text_parse_is_a_fatal_parse_error(spark):
    assert run(spark, '"abc"', ["int"])[2] == [("parse_error", True)]


def test_rules_hold_with_ansi_mode_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for literal, accepted, value, valid in CASES[:20]:
            got, ok, _ = run(spark, literal, accepted)
            assert ok is valid and (got == value or math.isclose(got, value, rel_tol=1e-12))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_typed_columns_take_their_kind_from_the_column_type(spark):
    c = contract_of(i=["int"], d=["double"], s=["string"], b=["bytes"], t=["string"])
    df = spark.createDataFrame(
        [(1, 3000000000, 0.1, 12.5, bytearray(b"\x01\x02"), None)],
        "id int, i bigint, d float, s double, b binary, t date")
    row = V.validate_typed(df, c, ["id"]).collect()[0]
    assert row["i"] == 2147483647
    assert row["d"] == 0.1
    assert row["s"] == "12.5"
    assert bytes(row["b"]) == b"\x01\x02"
    assert row["_valid"]
