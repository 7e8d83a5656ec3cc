"""Columns found in an XML feed, against the standard library's reading of each element."""

import collections

from feedconform.plans.drafts import scan_unknown_xml
from tests import rules

BITS = {"int_fits": 2 ** 31, "long_fits": 2 ** 63}


def plain_draft(elements):
    counts = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for text in elements:
        try:
            found = rules.xml_children(text)
        except rules.Malformed:
            continue
        for name, value in found:
            c = counts[name]
            c[0] += 1
            if value is rules.NESTED:
                c[1] += 1
                continue
            whole = rules.INT_RE.fullmatch(value)
            c[2] += bool(whole and -2 ** 31 <= int(value) < 2 ** 31)
            c[3] += bool(whole and -2 ** 63 <= int(value) < 2 ** 63)
            c[4] += bool(rules.FLOAT_RE.fullmatch(value.strip("".join(map(chr, range(33))))))
    accepted = {n: next((t for t, k in (("int", 2), ("long", 3), ("double", 4)) if c[0] > c[1] and c[k] == c[0] - c[1]), "string")
                for n, c in counts.items()}
    return {n: (accepted[n], *c) for n, c in counts.items()}


def check(spark, folder, elements):
    (folder / "feed").mkdir()
    (folder / "feed" / "a.xml").write_text("<activities>\n" + "\n".join(elements) + "\n</activities>\n", newline="")
    got = scan_unknown_xml(spark, str(folder / "feed"), str(folder / "table")).collect()
    assert {r.field: tuple(r)[1:] for r in got} == plain_draft(elements)
    return spark.read.parquet(str(folder / "table"))


def test_made_up_elements(spark, tmp_path):
    # Made up: names in two cases, nested, repeated, empty and self-closing children, entities, CDATA, damage.
    inner = ["<n>1</n><N>x</N>", "<n> 3000000000 </n><big>99999999999999999999</big>", "<n><m>1</m></n><e/>", "<e></e><f>1.5</f><f>2</f>",
             "<g>a &amp; b</g><g><![CDATA[<7>]]></g>", "<n>1</m>", "<h>&#49;2</h>", "<i>NaN</i><i>+7</i>"]
    table = check(spark, tmp_path, [f"<activity>{i}</activity>" for i in inner])
    assert table.columns == ["feed_file", "N", "big", "e", "f", "g", "h", "i", "n_2"]
    assert table.count() == 7
    assert sorted(r.n_2 for r in table.where("n_2 IS NOT NULL").collect()) == ["1", "3000000000"]
    assert [r.h for r in table.where("h IS NOT NULL").collect()] == ["12"]


def test_feed(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(f"{odd_dir}/activity_xml.parquet").select("xml").collect()
    table = check(spark, tmp_path, [r.xml for r in rows])
    assert table.count() > 0
