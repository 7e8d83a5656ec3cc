"""Profiles, coercion reports and record transforms against plain-Python versions."""

import collections
import json
import math

import duckdb
import pytest

from feedconform.plans import feeds, profiles, records
from feedconform.sources import tables as T
from tests import rules


@pytest.fixture(scope="module")
def bodies(odd_dir):
    rows = duckdb.sql(f"SELECT record_id, channel, body FROM '{odd_dir}/activity_json.parquet'").fetchall()
    return [(rid, ch, b) for rid, ch, b in rows if b is not None and b.strip() != ""]


def objects(bodies):
    for rid, _, body in bodies:
        try:
            yield rid, rules.parse_object(body)
        except rules.Malformed:
            continue


def kind9(v):
    k = rules.json_kind(v)
    return k


def test_observed_field_kinds(spark, odd_dir, bodies):
    want = collections.Counter((k, kind9(v)) for _, obj in objects(bodies) for k, v in obj.items())
    got = {(r["field"], r["kind"]): r["records"] for r in profiles.observed_field_kinds(spark, odd_dir).collect()}
    assert got == dict(want)


def _infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    kinds = set()
    for v in vals:
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int):
            kinds.add("bigint" if rules.LONG_MIN <= v <= rules.LONG_MAX else "double")
        elif isinstance(v, float):
            kinds.add("double")
        elif isinstance(v, str):
            kinds.add("string")
        elif isinstance(v, dict):
            kinds.add("struct")
        else:
            kinds.add("array")
    if kinds == {"bigint"}:
        return "bigint"
    if kinds <= {"bigint", "double"}:
        return "double"
    if len(kinds) > 1:
        return "string"
    kind = kinds.pop()
    if kind == "struct":
        names = sorted({k for v in vals for k in v})
        return "struct<" + ",".join(f"{n}:{_infer([v.get(n) for v in vals])}" for n in names) + ">"
    if kind == "array":
        return f"array<{_infer([x for v in vals for x in v])}>"
    return kind


def test_infer_feed_schema(spark, odd_dir, bodies):
    fields = collections.defaultdict(list)
    for _, obj in objects(bodies):
        for k, v in obj.items():
            fields[k].append(v)
    want = {k: _infer(v) for k, v in fields.items()}
    got = {r["field"]: r["inferred_type"] for r in profiles.infer_feed_schema(spark, odd_dir).collect()}
    assert got == want


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or math.isclose(a, b, rel_tol=1e-7)
    return a == b


def test_drop_null_nested_and_unknown(spark, odd_dir, bodies):
    c3 = T.contract(spark, odd_dir, 3).names
    want = {rid: [n for n in c3 if n in obj and rules.json_kind(obj[n]) in ("null", "array", "object")]
            for rid, obj in objects(bodies)}
    got = {r["record_id"]: list(r["dropped"]) for r in records.drop_null_nested(spark, odd_dir).collect()}
    assert got == want
    c1 = T.contract(spark, odd_dir, 1).names
    for r in records.drop_unknown_fields(spark, odd_dir).collect():
        obj = dict(objects([(r["record_id"], None, next(b for i, _, b in bodies if i == r["record_id"]))]))[
            r["record_id"]]
        kept = json.loads(r["kept"])
        assert kept == {k: v for k, v in obj.items() if k in c1}
        assert list(r["_unmapped"]) == [k for k in obj if k not in c1]


def test_contract_version_diff(spark, odd_dir, bodies):
    c1 = [(f.name, f.accepted) for f in T.contract(spark, odd_dir, 1).fields]
    c3 = [(f.name, f.accepted) for f in T.contract(spark, odd_dir, 3).fields]
    names1 = {n for n, _ in c1}
    want = {}
    for rid, obj in objects(bodies):
        v1 = rules.validate_object(obj, c1)[2]
        v2 = rules.validate_object(obj, c3)[2]
        if v1 != v2:
            want[rid] = (v1, v2, [n for n, _ in c3 if n not in names1 and n in obj])
    got = {r["record_id"]: (r["valid_v1"], r["valid_v2"], list(r["newly_unmapped"]))
           for r in records.contract_version_diff(spark, odd_dir).collect()}
    assert got == want


def test_malformed_and_issue_listing(spark, odd_dir, bodies):
    want = {rid for rid, _, b in bodies if rid not in dict(objects([(rid, None, b)]))}
    assert {r["record_id"] for r in feeds.malformed_records(spark, odd_dir).collect()} == want
    issues = feeds.record_issues(spark, odd_dir).collect()
    assert {r["record_id"] for r in issues if r["reason"] == "malformed"} == want
    assert all(r["fatal"] for r in issues if r["reason"] in ("malformed", "parse_error"))


def test_summaries_add_up(spark, odd_dir):
    summary = profiles.feed_validation_summary(spark, odd_dir).collect()
    assert all(r["records"] == r["valid"] + r["rejected"] for r in summary)
    assert all(r["malformed"] <= r["rejected"] for r in summary)
    totals = collections.Counter()
    for r in summary:
        totals[r["feed"]] += r["records"]
    assert totals["activity_xml"] == T.activity_xml(spark, odd_dir).count()
    assert totals["activity_json"] == T.activity_json_records(spark, odd_dir).count()
    assert totals["description_json"] == T.description_records(spark, odd_dir).count()
    census = {(r["feed"], r["field"]): r for r in profiles.unmapped_field_census(spark, odd_dir).collect()}
    names = {(r["feed"], r["field"]) for r in profiles.unmapped_fields(spark, odd_dir).collect()}
    assert set(census) == names
    assert all(r["first_received"] <= r["last_received"] and r["sources"] <= r["records"] for r in census.values())


def test_cross_feed_reports_against_rules(spark, odd_dir):
    def fields(contract):
        return [(f.name, f.accepted) for f in contract.fields]

    c1, c2, c3 = (T.contract(spark, odd_dir, i) for i in (1, 2, 3))
    checked = []
    for r in T.table(spark, odd_dir, "activity_xml").select("feed_file", "received_at", "xml").collect():
        checked.append(("activity_xml", r["feed_file"], r["received_at"], rules.validate_xml_text(r["xml"], fields(c1))))
    for r in T.description_records(spark, odd_dir).select("feed_file", "received_at", "line").collect():
        checked.append(("description_json", r["feed_file"], r["received_at"],
                        rules.validate_json_text(r["line"], fields(c2))))
    for r in T.activity_json_records(spark, odd_dir).select("channel", "received_at", "body").collect():
        checked.append(("activity_json", r["channel"], r["received_at"], rules.validate_json_text(r["body"], fields(c3))))
    summary = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    reasons = collections.Counter()
    census = {}
    for feed, source, received, (_, issues, valid, unmapped) in checked:
        s = summary[(feed, source)]
        s[0] += 1
        s[1] += valid
        s[2] += not valid
        s[3] += bool(issues) and not valid and all(i[2] == "malformed" for i in issues)
        s[4] += bool(unmapped)
        for field, _, reason, fatal in {(i[0], None, i[2], i[3]) for i in issues}:
            reasons[(feed, field, reason, fatal)] += 1
        for name in dict.fromkeys(unmapped):
            c = census.setdefault((feed, name), [0, set(), received, received])
            c[0] += 1
            c[1].add(source)
            c[2], c[3] = min(c[2], received), max(c[3], received)
    got = {(r["feed"], r["source"]): [r["records"], r["valid"], r["rejected"], r["malformed"], r["with_unmapped"]]
           for r in profiles.feed_validation_summary(spark, odd_dir).collect()}
    assert got == dict(summary)
    got = {(r["feed"], r["field"], r["reason"], r["fatal"]): r["records"]
           for r in profiles.reject_reason_summary(spark, odd_dir).collect()}
    assert got == dict(reasons)
    got = {(r["feed"], r["field"]): (r["records"], r["sources"], r["first_received"], r["last_received"])
           for r in profiles.unmapped_field_census(spark, odd_dir).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in census.items()}


def test_rows_to_json_against_an_element_tree_reading(spark, odd_dir):
    names = ["userName", "websiteName", "activityTypeCode", "loggedInTime", "number_of_views"]
    want = {}
    for r in T.table(spark, odd_dir, "activity_xml").select("element_id", "xml").collect():
        try:
            children = rules.xml_children(r["xml"])
        except rules.Malformed:
            want[r["element_id"]] = None
            continue
        found = {}
        for name, value in children:
            found.setdefault(name, value)
        want[r["element_id"]] = {n: found[n] for n in names if n in found and found[n] is not rules.NESTED}
    got = {r["element_id"]: json.loads(r["json"]) if r["json"] is not None else None
           for r in records.rows_to_json(spark, odd_dir).collect()}
    assert got == want


def _near(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6))
    return a == b


def test_clean_json_against_rules(spark, odd_dir, bodies):
    contract = T.contract(spark, odd_dir, 3)
    fields = [(f.name, f.accepted) for f in contract.fields]
    want = {}
    for rid, _, body in bodies:
        values, _, valid, _ = rules.validate_json_text(body, fields)
        if valid:
            want[rid] = {n: v for n, v in values.items() if v is not None}
    got = {r["record_id"]: json.loads(r["json"]) for r in feeds.clean_json(spark, odd_dir).collect()}
    assert set(got) == set(want)
    special = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
    bad = []
    for rid, obj in got.items():
        exp = want[rid]
        if list(obj) != [n for n in contract.names if n in exp]:
            bad.append((rid, list(obj), list(exp)))
            continue
        for n, v in obj.items():
            e = exp[n]
            if isinstance(e, (bytes, bytearray)):
                continue
            if isinstance(e, float) and isinstance(v, str):
                v = special[v]
            if isinstance(e, float) and math.isnan(e):
                ok = isinstance(v, float) and math.isnan(v)
            else:
                ok = _near(v, e)
            if not ok:
                bad.append((rid, n, v, e))
    assert not bad, bad[:5]


def test_preview_rows_are_the_first_valid_elements(spark, odd_dir):
    valid = sorted(tuple(r) for r in feeds.filter_valid(spark, odd_dir).collect())
    got = [tuple(r) for r in feeds.preview_rows(spark, odd_dir).collect()]
    assert sorted(got) == valid[:20] and len(got) == 20
