"""Tables published together are replaced together."""

import pytest

from feedconform.operators import validate as V
from feedconform.plans.publish import publish_feeds, publish_tables, published_feeds, published_table
from feedconform.sources.contracts import parse_contract

CONTRACT = parse_contract({"name": "r", "fields": [{"name": "n", "type": ["null", "int"]}]})


def feed(spark, *bodies):
    return V.validate_json(spark.createDataFrame([(b,) for b in bodies], "body string"), "body", CONTRACT), CONTRACT


def test_a_new_publication_replaces_all_tables(spark, tmp_path):
    place = str(tmp_path / "place")
    publish_feeds({"a": feed(spark, '{"n": 1}'), "b": feed(spark, '{"n": 2}', "[")}, place)
    publish_feeds({"a": feed(spark, '{"n": 3}', '{"n": "x"}'), "b": feed(spark)}, place)
    rows = published_feeds(spark.newSession(), place, ["a", "b"])
    assert rows.columns == ["feed", "valid", "n", "payload", "reasons"]
    assert sorted(map(tuple, rows.collect()), key=str) == [("a", False, None, '{"n": "x"}', ["parse_error"]), ("a", True, 3, None, None)]
    assert published_table(spark, place, "b_valid").columns == ["n"]


def test_a_failed_run_leaves_the_previous_tables(spark, tmp_path):
    place = str(tmp_path / "place")
    publish_tables({"x": spark.range(1), "y": spark.range(2)}, place)
    with pytest.raises(Exception):
        publish_tables({"x": spark.range(5), "y": spark.range(5).selectExpr("raise_error('stopped') AS id")}, place)
    assert (published_table(spark, place, "x").count(), published_table(spark, place, "y").count()) == (1, 2)
