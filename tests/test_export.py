"""Single-file export, reruns, the JSON Lines sink and the quarantine."""

import collections
import os

from feedconform.plans import export, joins, records
from feedconform.sources import sinks as S


def _files(folder):
    return sorted(os.listdir(folder))


def test_single_file_export_replaces_and_cleans_up(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "activityTypeCode int, activityTypeDescription string")
    target = str(tmp_path / "out" / "result.jsonl")
    S.export_single_file(df, target)
    S.export_single_file(df.where("activityTypeCode = 1"), target)
    assert _files(tmp_path / "out") == ["result.jsonl"]
    assert open(target).read().splitlines() == ['{"activityTypeCode":1,"activityTypeDescription":"a"}']
    assert not os.path.exists(tmp_path / "w1" / "staging") and not os.path.exists(tmp_path / "w2" / "staging")


def test_empty_result_gives_an_empty_file(spark, tmp_path):
    df = spark.createDataFrame([], "activityTypeCode int, activityTypeDescription string")
    target = str(tmp_path / "empty.jsonl")
    S.export_single_file(df, target)
    assert os.path.getsize(target) == 0


def test_null_description_is_omitted(spark, tmp_path):
    df = spark.createDataFrame([(5, None)], "activityTypeCode int, activityTypeDescription string")
    target = str(tmp_path / "r.jsonl")
    S.export_single_file(df, target)
    assert open(target).read().strip() == '{"activityTypeCode":5}'


def test_export_twice_gives_the_same_content(spark, odd_dir, tmp_path):
    target = str(tmp_path / "job.jsonl")
    export.run_export(spark, odd_dir, target)
    first = collections.Counter(open(target).read().splitlines())
    export.run_export(spark, odd_dir, target)
    assert collections.Counter(open(target).read().splitlines()) == first
    assert sum(first.values()) == joins.select_columns(spark, odd_dir).count()


def test_json_sink_round_trip_keeps_text(spark, tmp_path):
    # Made-up text with quotes, backslashes, newlines and emoji.
    rows = [("a\"b", "c\\d", "line\nbreak", "😀é"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "user string, website string, activityTypeDescription string, "
                                     "signedInTime string")
    folder = str(tmp_path / "sink")
    S.write_json_lines(df, folder)
    S.write_json_lines(df, folder)
    assert not any(n.startswith("_SUCCESS") for n in os.listdir(folder))
    back = spark.read.schema(df.schema).json(folder).collect()
    assert collections.Counter(map(tuple, back)) == collections.Counter(rows)
    text = "".join(open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n.endswith(".json"))
    assert "{}" in text


def test_json_sink_query_equals_valid_descriptions(spark, odd_dir):
    back = collections.Counter(map(tuple, records.json_sink(spark, odd_dir).collect()))
    valid = collections.Counter(map(tuple, joins.valid_descriptions(spark, odd_dir)
                                    .select("user", "website", "activityTypeDescription", "signedInTime")
                                    .collect()))
    assert back == valid


def test_quarantine_plus_valid_equals_input(spark, odd_dir, tmp_path):
    paths = export.run_with_quarantine(spark, odd_dir, str(tmp_path / "run"))
    q = spark.read.schema(export.QUARANTINE_SCHEMA).json(paths["quarantine"])
    act = spark.read.parquet(paths["activity_table"])
    desc = spark.read.parquet(paths["description_table"])
    assert q.where("feed = 'activity'").count() + act.where("_valid").count() == act.count()
    assert q.where("feed = 'description'").count() + desc.where("_valid").count() == desc.count()
    assert q.where("size(reasons) = 0").count() == 0


def test_quarantine_rows_against_rules(spark, odd_dir):
    from tests import rules
    from feedconform.sources import tables as T

    def fields(contract):
        return [(f.name, f.accepted) for f in contract.fields]

    c1, c2 = T.contract(spark, odd_dir, 1), T.contract(spark, odd_dir, 2)
    want = collections.Counter()
    for r in T.table(spark, odd_dir, "activity_xml").select("element_id", "feed_file", "xml").collect():
        _, issues, valid, _ = rules.validate_xml_text(r["xml"], fields(c1))
        if not valid:
            reasons = tuple(sorted({i[2] for i in issues if i[3]}))
            want[("activity", r["feed_file"], r["element_id"], r["xml"], reasons)] += 1
    for r in T.description_records(spark, odd_dir).select("feed_file", "line_no", "line").collect():
        _, issues, valid, _ = rules.validate_json_text(r["line"], fields(c2))
        if not valid:
            reasons = tuple(sorted({i[2] for i in issues if i[3]}))
            want[("description", r["feed_file"], r["line_no"], r["line"], reasons)] += 1
    got = collections.Counter((r["feed"], r["feed_file"], r["ref"], r["payload"], tuple(r["reasons"]))
                              for r in export.activity_join_export_quarantine(spark, odd_dir).collect())
    assert got == want
