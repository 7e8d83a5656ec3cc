"""Files that broke off keep their whole elements and lose nothing else."""

from feedconform.plans.salvage import salvage_files
from feedconform.sources.contracts import parse_contract

CONTRACT = parse_contract({"name": "r", "fields": [{"name": "n", "type": ["null", "int"]}]})


def test_every_way_to_break_off(spark, tmp_path):
    # Made up: complete and damaged elements, and files that end in every kind of place.
    a, bad, odd = "<activity><n>1</n></activity>", "<activity><n></activity>", '<activity id="2"><n>x</n></activity>'
    head = "<activities>\n"
    files = {"whole.xml": head + a + "\n" + bad + odd + "\n</activities>\n", "half.xml": head + a + "\n<activity><n>2</n>",
             "tag.xml": head + a + a + "<activity><n>2</n></activity", "between.xml": head + a + "\n" + odd, "start.xml": head + a + "\n<acti",
             "head.xml": "<activit", "none.xml": head + "</activities>", "é.xml": head + a.replace("1", "é") + "<activity>é"}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    place = str(tmp_path / "out")
    got = {r.feed_file: tuple(r)[1:] for r in salvage_files(spark, str(tmp_path / "in"), CONTRACT, place).collect()}
    accent = next(n for n in got if n not in files) if "é.xml" not in got else "é.xml"
    assert got == {"whole.xml": (False, 3, 1, None), "half.xml": (True, 1, 1, "<activity><n>2</n>"),
                   "tag.xml": (True, 2, 2, "<activity><n>2</n></activity"), "between.xml": (True, 2, 1, None),
                   "start.xml": (True, 1, 1, None), "head.xml": (True, 0, 0, None), "none.xml": (False, 0, 0, None),
                   accent: (True, 1, 0, "<activity>é")}
    assert [r.n for r in spark.read.parquet(f"{place}/valid").collect()] == [1] * 6
    assert {r.feed_file for r in spark.read.parquet(f"{place}/again").collect()} == got.keys() - {"whole.xml", "none.xml"}
