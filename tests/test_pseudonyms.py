"""Pseudonyms keep the feeds joinable, last, and tell nothing without the secret."""

from collections import Counter

from feedconform.plans import joins
from feedconform.plans.pseudonyms import feeds_pseudonymise, pseudonym


def test_names_and_pseudonyms_correspond(spark):
    names = ["ann", "Ann", "ann ", "", None, "é", "é", "ann"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    one, again, other = ([r[0] for r in df.select(pseudonym(df.name, s)).collect()] for s in (b"first", b"first", b"second"))
    assert one == again and one[4] is None and one[0] == one[7]
    assert len(set(one)) == 7 and not (set(one) & set(other)) - {None}


def test_feeds_join_as_before(spark, odd_dir, tmp_path):
    secret = b"made up for the test"
    rows = feeds_pseudonymise(spark, odd_dir, secret, str(tmp_path / "out"))
    sides = rows.where("feed = 'activity'"), rows.where("feed = 'description'").selectExpr(
        "pseudonym", "website", "feed_file AS desc_file", "ref AS desc_line")
    found = sides[0].join(sides[1], ["pseudonym", "website"]).select("ref", "desc_file", "desc_line")
    expected = joins.left_join(spark, odd_dir).where("desc_file IS NOT NULL").select("element_id", "desc_file", "desc_line")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    shown = rows._jdf.queryExecution().toString()
    assert secret.decode() not in shown and secret.hex() not in shown
