"""Records that are easily misread: XML names that differ by case, comments, text after a record."""

import pytest

from feedconform.functions.kinds import json_fields, json_source
from feedconform.operators import validate as V
from feedconform.plans import export
from feedconform.sources import files
from feedconform.sources.contracts import parse_contract
from feedconform.streaming import jobs


def contract(**fields):
    return parse_contract({"type": "record", "name": "r", "fields": [
        {"name": n, "type": ["null", t]} for n, t in fields.items()]})


ACTIVITY = contract(userName="string", n="int")


@pytest.mark.parametrize("xml, expected", [
    ("<activity><userName>right</userName><UserName>wrong</UserName></activity>", ("right", None, True, ["UserName"])),
    ("<activity><USERNAME/><userName>right</userName></activity>", ("right", None, True, ["USERNAME"])),
    ("<activity><UserName>a & b</UserName><userName>x</userName></activity>", (None, None, False, [])),
    ("<activity><userName>a<!-- note -->b</userName><!-- <n>4</n> --></activity>", ("ab", None, True, [])),
    ("<activity><userName><![CDATA[<!-- kept -->]]></userName></activity>", ("<!-- kept -->", None, True, [])),
    ("<activity><n>5</n></activity> junk", (None, None, False, [])),
    ("<activity><n>5</n></activity>\n", (None, 5, True, [])),
    ("<activity/>", (None, None, True, [])),
])
def test_xml_records(spark, xml, expected):
    row = V.validate_xml(spark.createDataFrame([(xml,)], "xml string"), "xml", ACTIVITY).first()
    assert (row.userName, row.n, row._valid, row._unmapped) == expected


@pytest.mark.parametrize("body, valid", [
    ('{"n": 1}', True), ('{"n": 1}{"n": 2}', False), ('{"n": 1} x', False), ('{"n": 1}] x', False),
    ('{"n": 1}, "m": {}', False), ('{"n": "12"}', True), ('{"n": "12\\n"}', False), ('{"a": 1}, "end": {}} x', False),
    ('{"m": {"a": 1, "a": 2}}', True), ('{"n": 1, "n": 1}', False), ('{"n": 007}', False), ('{"m": NaN}', False),
    ("{'n': 1}", False), ('{"m": {1: 2}}', False), ('{"m": "cut', False), ('{"m": "cut\\\\', False), (' {"n": 1}\n', True),
    ('[{"n": 1}]', False), ("null", False), ("{}", True), ('{"n": 1.}', False), ('{"m": -}', False)])
def test_json_records(spark, body, valid):
    assert V.validate_json(spark.createDataFrame([(body,)], "body string"), "body", ACTIVITY).first()._valid is valid


def test_values_keep_their_text(spark):
    values = {"a": ("1.50", "1.50"), "b": ("-1e3", "-1e3"), "c": ("12345678901234567890123", "12345678901234567890123"),
              "d": ('"n1 \\\\ \\"2\\""', 'n1 \\ "2"'), "e": ("true", "true"), "f": ('"true"', "true"), "g": ("null", None),
              "h": ('{"k": "v"}', None), "i": ("[1]", None), "j": ('"' + "x1" * 500_000 + '"', "x1" * 500_000)}
    body = "{" + ", ".join(f'"{k}": {v}' for k, (v, _) in values.items()) + "}"
    row = V.json_columns(spark.createDataFrame([(body,)], "body string"), "body", list(values), []).first()
    assert [row[k] for k in values] == [text for _, text in values.values()]


def test_nested_values_keep_their_source(spark):
    body = '{"o": {"k": [1.50, "n1", "s\\"", {"x": -2e5}], "s": "n7"}, "t": "a\\"b", "z": null}'
    row = spark.createDataFrame([(body,)], "body string").select(json_fields("body").alias("f")) \
        .selectExpr(*[f"{json_source(f"f['s{k}']")} AS {k}" for k in "otz"]).first()
    assert row.o == '{"k":[1.50,"n1","s\\"",{"x":-2e5}],"s":"n7"}' and (row.t, row.z) == ('"a\\"b"', "null")


def test_whole_job_on_files(spark, tmp_path):
    """The feeds here are made up for the test."""
    (tmp_path / "a.xml").write_text("<activities><activity><who>ann</who><code>007</code></activity>\n"
                                    "<activity><who>bo</who><code>2</code></activity>"
                                    "<activity><who>cy</who><code>x</code></activity></activities>")
    (tmp_path / "b.jsonl").write_text('{"name": "ann", "says": "hello"}\n\n{"name": "ann", "says": "bye"}\n{"name": \n')
    target = export.export_files(
        spark, str(tmp_path / "a.xml"), str(tmp_path / "b.jsonl"), contract(who="string", code="int"),
        contract(name="string", says="string"), [("who", "name")], ["code", "says"], str(tmp_path / "out.jsonl"))
    with open(target) as lines:
        assert sorted(lines.read().splitlines()) == ['{"code":2}', '{"code":7,"says":"bye"}', '{"code":7,"says":"hello"}']


def test_only_whole_elements_are_read(spark, tmp_path):
    """The feed ends within an element, and comments hold others."""
    (tmp_path / "a.xml").write_text("<activities><!-- <activity><n>0</n></activity> -->\n<activity><n>1</n></activity>"
                                    "<!-- <activity> --><activity><n>2</n><!-- 3 --></activity>\n<activity><n>4</n>")
    (tmp_path / "b.xml").write_text("<activities>\n<activity/></activities>")
    (tmp_path / "c.xml").write_text("<activities><activity><n>5</n></activity></activities>")
    rows = files.scan_xml(spark, str(tmp_path), ["n"]).collect()
    assert sorted((r.feed_file, r.n or "", r._corrupt_record is None) for r in rows if r.feed_file != "b.xml") == [
        ("a.xml", "", False), ("a.xml", "1", True), ("a.xml", "2", True), ("c.xml", "5", True)]


def test_copies_are_passed_on_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "first")
    for batch in ([(2, "a", "x"), (1, "a", "x"), (3, "b", "x")], [(4, "a", "x"), (5, "a", "x "), (6, None, "x")], [(7, None, "x"), (8, "b", "x")]):
        spark.createDataFrame(batch, "id int, channel string, body string").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("id int, channel string, body string").parquet(landing)
        jobs.first_copies_stream(stream, ["channel", "body"], ["id"], out, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.id for r in jobs.read_sink(spark, out).collect()) == [1, 3, 5, 6]


def test_late_files_count_in_their_slots(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "slots")
    schema = "at timestamp, body string"
    for day in (5, 1, 3):
        spark.sql(f"""SELECT timestamp'2026-01-0{day} 00:03:00' AS at, '{{"n": {day}}}' AS body""") \
            .write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        jobs.slot_counts_stream(stream, "body", ACTIVITY, "at", out, str(tmp_path / "checkpoint")).awaitTermination()
    rows = sorted((r.slot_start.day, r.records, r.valid, r.rejected) for r in jobs.slot_counts(spark, out).collect())
    assert rows == [(1, 1, 1, 0), (3, 1, 1, 0), (5, 1, 1, 0)]
