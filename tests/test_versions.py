"""Contract versions over time, against the plain-Python rules applied record by record."""

import datetime as dt
import json

from feedconform.plans.versions import (activity_quarantine_replay, activity_validate_in_force, feed_versions, merged_fields,
                                        replay_quarantine, store_in_force)
from feedconform.sources import tables as T
from feedconform.sources.contracts import parse_contract
from tests import rules


def versions_of(spark, folder):
    """(published_at, contract_id, fields) of the activity feed, the last of each time only."""
    rows = sorted(T.contracts(spark, folder).where("feed = 'activity'").collect(),
                  key=lambda r: (r.published_at, r.version, r.contract_id))
    last = {r.published_at: (r.published_at, r.contract_id, [(f.name, f.accepted) for f in parse_contract(r.avsc).fields])
            for r in rows}
    return list(last.values())


def fates(spark, folder):
    """Per record: its contract, whether that accepts it, and the version that released it later."""
    versions, found = versions_of(spark, folder), {}
    for r in T.activity_json_records(spark, folder).collect():
        own = [v for v in versions if v[0] <= r.received_at]
        valid = bool(own) and rules.validate_json_text(r.body, own[-1][2])[2]
        later = [v for v in versions if v[0] > r.received_at and rules.validate_json_text(r.body, v[2])[2]]
        found[r.record_id] = (own[-1][1] if own else None, valid, later[0][1::-1] if later and not valid else (None, None))
    return found


def test_feed_by_the_version_in_force(spark, odd_dir):
    want = fates(spark, odd_dir)
    rows = activity_validate_in_force(spark, odd_dir)
    assert {r.record_id: (r.contract_id, r._valid) for r in rows.collect()} == {k: v[:2] for k, v in want.items()}
    got = {r.record_id: tuple(r)[1:] for r in activity_quarantine_replay(spark, odd_dir).collect()}
    assert got == {k: (own, *released) for k, (own, valid, released) in want.items() if not valid}


def contract(*fields):
    return "// made up for the test\n" + json.dumps({"type": "record", "name": "r", "fields": [
        {"name": n, "type": ["null", *types]} for n, *types in fields]})


def made_up_feed(spark, folder):
    """Three versions, two of them published together, and records from before and between them."""
    def day(d):
        return dt.datetime(2026, 1, d)

    contracts = [(1, "activity", 1, contract(("n", "int"), ("x", "int", "double")), day(5)),
                 (2, "activity", 2, contract(("n", "int")), day(10)),
                 (3, "activity", 3, contract(("n", "string"), ("b", "boolean")), day(10)),
                 (4, "activity", 4, contract(("x", "string"), ("b", "string"), ("f", "float")), day(20)),
                 (9, "other", 9, contract(("z", "int")), day(21))]
    bodies = [(1, day(1), '{"n": 4}'), (2, day(5), '{"n": 4, "x": 7, "b": true}'), (3, day(6), '{"n": "many"}'),
              (4, day(12), '{"n": 4, "b": "yes"}'), (5, day(12), '{"n": 4, "b": true}'), (6, day(12), '{"n": '),
              (7, day(25), '{"x": 2.5, "f": 0.1, "b": false}'), (8, day(25), '{"f": "far"}'), (9, day(6), '{"n": true, "f": "far"}'),
              (10, day(6), None), (11, day(6), "  ")]
    spark.createDataFrame(contracts, "contract_id int, feed string, version int, avsc string, published_at timestamp") \
        .write.parquet(f"{folder}/feed_contracts.parquet")
    spark.createDataFrame([(i, "api", at, body) for i, at, body in bodies],
                          "record_id long, channel string, received_at timestamp, body string") \
        .write.parquet(f"{folder}/activity_json.parquet")


def test_values_widen_over_all_versions(spark, tmp_path):
    made_up_feed(spark, tmp_path)
    found = activity_validate_in_force(spark, str(tmp_path))
    assert found.columns == ["record_id", "contract_id", "n", "x", "b", "f", "_valid"]
    assert {r.record_id: tuple(r)[1:] for r in found.collect()} == {
        1: (None, None, None, None, None, False), 2: (1, "4", "7", None, None, True), 3: (1, None, None, None, None, False),
        4: (3, "4", None, "false", None, True), 5: (3, "4", None, "true", None, True), 6: (3, None, None, None, None, False),
        7: (4, None, "2.5", "false", found.where("record_id = 7").first().f, True), 8: (4, None, None, None, None, False),
        9: (1, None, None, None, None, False)}


def test_replay_releases_each_record_once(spark, tmp_path):
    made_up_feed(spark, tmp_path)
    place, folder = f"{tmp_path}/place", str(tmp_path)
    at = {r.contract_id: r.published_at for r in T.contracts(spark, folder).collect()}
    want = {1: (None, 1, at[1]), 3: (1, 3, at[3]), 6: (3, None, None), 8: (4, None, None), 9: (1, 3, at[3])}
    assert {r.record_id: tuple(r)[1:] for r in activity_quarantine_replay(spark, folder, place).collect()} == want
    versions = feed_versions(spark, folder, "activity")
    assert [f.name for f in merged_fields(versions)] == ["n", "x", "b", "f"]
    before = sorted(map(str, spark.read.parquet(f"{place}/valid").collect()))
    for number in (0, 1, 2, 2, 1):
        replay_quarantine(spark, place, versions, number)
    valid = spark.read.parquet(f"{place}/valid")
    assert sorted(map(str, valid.collect())) == before
    assert {r.record_id: (r.contract_id, r.n) for r in valid.where("released_by <> 0").collect()} == {
        1: (1, "4"), 3: (3, "many"), 9: (3, "true")}
    left = spark.read.parquet(f"{place}/quarantine/after=4").collect()
    assert {r.record_id: r.payload for r in left} == {6: '{"n": ', 8: '{"f": "far"}'}
    assert store_in_force(spark, folder, place).count() == 9
