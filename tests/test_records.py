"""Whole-record cases: unknown names, empty and malformed records, XML shapes."""

from feedconform.operators import validate as V
from feedconform.sources.contracts import parse_contract

ACTIVITY = parse_contract({"name": "A", "type": "record", "fields": [
    {"name": "userName", "type": ["null", "string"]},
    {"name": "websiteName", "type": ["null", "string"]},
    {"name": "activityTypeCode", "type": ["null", "int"], "default": None},
    {"name": "loggedInTime", "type": ["null", "string"], "logicalType": "date", "default": None},
    {"name": "number_of_views", "type": ["null", "int"], "default": None},
]})


def validate_bodies(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    return {r["id"]: r for r in V.validate_json(df, "body", ACTIVITY, ["id"]).collect()}


def test_json_record_cases(spark):
    rows = validate_bodies(spark, [
        '{"userName": "a", "UserName": "b", "extra": 1}',
        "{}",
        '{"activityTypeCode": "x", "number_of_views": "y"}',
        '{"userName": "a"',
        "[1, 2]",
        "42",
        '{"userName": "a", "userName": "b"}',
        '  {"userName": "padded"}  ',
    ])
    assert rows[0]["_valid"] and rows[0]["userName"] == "a" and list(rows[0]["_unmapped"]) == ["UserName", "extra"]
    assert rows[1]["_valid"] and rows[1]["userName"] is None
    assert not rows[2]["_valid"] and len(rows[2]["_issues"]) == 2
    for i in (3, 4, 5, 6):
        assert not rows[i]["_valid"]
        assert [x["reason"] for x in rows[i]["_issues"]] == ["malformed"]
        assert rows[i]["userName"] is None
    assert rows[3]["_raw"] == '{"userName": "a"'
    assert rows[7]["_valid"] and rows[7]["userName"] == "padded"


def test_xml_element_cases(spark):
    xs = [
        "<activity><userName> a&amp;b </userName><websiteName><![CDATA[x<y]]></websiteName>"
        "<activityTypeCode>001</activityTypeCode></activity>",
        "<activity><userName>a</userName><websiteName>b</websitename></activity>",
        "<activity><number_of_views><desktop>0</desktop></number_of_views></activity>",
        "<activity><userName/><activityTypeCode></activityTypeCode></activity>",
        "<activity><UserName>a</UserName><deviceClass>tv</deviceClass></activity>",
        "<activity><activityTypeCode>&003</activityTypeCode></activity>",
        "<activity><number_of_views>many</number_of_views></activity>",
    ]
    df = spark.createDataFrame(list(enumerate(xs)), "id int, xml string")
    rows = {r["id"]: r for r in V.validate_xml(df, "xml", ACTIVITY, ["id"]).collect()}
    assert rows[0]["userName"] == "a&b" and rows[0]["websiteName"] == "x<y" and rows[0]["activityTypeCode"] == 1
    assert not rows[1]["_valid"] and rows[1]["userName"] is None
    assert rows[2]["_valid"] and rows[2]["number_of_views"] is None
    assert rows[3]["userName"] == "" and not rows[3]["_valid"]
    assert rows[4]["_valid"] and rows[4]["userName"] is None and list(rows[4]["_unmapped"]) == ["UserName", "deviceClass"]
    assert not rows[5]["_valid"]
    assert [i["reason"] for i in rows[6]["_issues"]] == ["parse_error"]


def test_reject_line_layout(spark):
    df = spark.createDataFrame([(1, '{"activityTypeCode": "x\\"y"}')], "id int, body string")
    r = V.reject_records(V.validate_json(df, "body", ACTIVITY, ["id"]), ["id"]).collect()[0]
    assert '"' not in r["message"] and "activityTypeCode" in r["message"]
    assert r["line"] == r["message"] + "||" + r["payload"]
    assert r["payload"] == '{"activityTypeCode": "x\\"y"}'
