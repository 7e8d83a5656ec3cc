"""Queries with a DuckDB statement of their result agree with it."""

import collections
import math
import os

import duckdb
import pytest

from feedconform.plans import feeds, joins, profiles, records


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("activity_json", "description_json", "feed_contracts"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    return con.sql(sql).fetchall()


def test_utc_format(spark, mid_dir):
    got = collections.Counter(map(tuple, records.utc_format(spark, mid_dir).collect()))
    assert got == collections.Counter(_duck(mid_dir, records.UTC_FORMAT_SQL))


def test_utc_format_does_not_depend_on_the_session_zone(spark, small_dir):
    first = records.utc_format(spark, small_dir).orderBy("record_id").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert records.utc_format(spark, small_dir).orderBy("record_id").collect() == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_contract_to_schema(spark, small_dir):
    got = sorted((r["contract_id"], r["position"], r["field"], tuple(r["accepted"]), r["spark_type"],
                  r["has_default"]) for r in records.contract_to_schema(spark, small_dir).collect())
    want = sorted((a, b, c, tuple(d), e, f) for a, b, c, d, e, f in _duck(small_dir, records.CONTRACT_TO_SCHEMA_SQL))
    assert got == want


def _plain(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _bag(rows):
    return collections.Counter(tuple(_plain(v) for v in r) for r in rows)


def test_malformed_records(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        got = _bag(map(tuple, feeds.malformed_records(spark, folder).collect()))
        assert got == _bag(_duck(folder, feeds.MALFORMED_BODIES_SQL))


def test_description_key_conflicts(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        got = _bag(map(tuple, joins.description_key_conflicts(spark, folder).collect()))
        want = _bag(_duck(folder, joins.DISAGREEING_DESCRIPTIONS_SQL))
        assert got == want and len(want) > 0


@pytest.mark.parametrize("query,sql", [
    (profiles.observed_field_kinds, profiles.OBSERVED_KINDS_SQL),
    (records.drop_null_nested, records.DROPPED_NESTED_SQL),
    (records.json_to_rows, records.DESCRIPTION_TEXTS_SQL),
])
def test_json_feed_reports(spark, odd_dir, mid_dir, query, sql):
    for folder in (odd_dir, mid_dir):
        want = _bag(_duck(folder, sql))
        assert _bag(map(tuple, query(spark, folder).collect())) == want and len(want) > 0
