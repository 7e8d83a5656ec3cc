"""The validation jobs agree record by record with the plain-Python rules."""

import math

import pytest
from pyspark.sql import functions as F

from feedconform.plans import feeds
from feedconform.sources import tables as T
from tests import rules


def _fields(contract):
    return [(f.name, f.accepted) for f in contract.fields]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def _check(rows, expected_fn, contract, key):
    names = contract.names
    mismatches = []
    for r in rows:
        values, issues, valid, unmapped = expected_fn(r["_raw"], _fields(contract))
        got_issues = sorted((i["field"] or "", i["reason"], i["fatal"]) for i in r["_issues"])
        want_issues = sorted((i[0] or "", i[2], i[3]) for i in issues)
        bad = [n for n in names if not _same(r[n], values[n])]
        if bad or r["_valid"] != valid or got_issues != want_issues or list(r["_unmapped"]) != unmapped:
            mismatches.append((r[key], bad, r["_valid"], valid, got_issues, want_issues,
                               list(r["_unmapped"]), unmapped, r["_raw"][:200]))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_activity_json_against_rules(spark, odd_dir, mid_dir, which):
    folder = odd_dir if which == "odd" else mid_dir
    for contract_id in (1, 3, 5):
        contract = T.contract(spark, folder, contract_id)
        rows = feeds.activity_json_validate(spark, folder, contract_id).collect()
        _check(rows, rules.validate_json_text, contract, "record_id")


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_description_json_against_rules(spark, odd_dir, mid_dir, which):
    folder = odd_dir if which == "odd" else mid_dir
    contract = T.contract(spark, folder, 2)
    rows = feeds.description_json_validate(spark, folder).collect()
    _check(rows, rules.validate_json_text, contract, "line_no")


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_activity_xml_against_rules(spark, odd_dir, mid_dir, which):
    folder = odd_dir if which == "odd" else mid_dir
    contract = T.contract(spark, folder, 1)
    rows = feeds.activity_xml_validate(spark, folder).collect()
    _check(rows, rules.validate_xml_text, contract, "element_id")


def test_every_record_is_valid_or_rejected(spark, odd_dir):
    v = feeds.activity_xml_validate(spark, odd_dir)
    total = T.activity_xml(spark, odd_dir).count()
    assert v.where("_valid").count() + v.where("NOT _valid").count() == total
    assert v.where(F.col("_valid").isNull()).count() == 0


def test_description_replays_count_once(spark, odd_dir):
    raw = T.description_lines(spark, odd_dir).where(~F.col("line").rlike(T.BLANK))
    distinct = raw.select("feed_file", "line_no").distinct().count()
    assert feeds.description_json_validate(spark, odd_dir).count() == distinct
