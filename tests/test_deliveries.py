"""Delivery reports agree with plain-Python versions computed row by row."""

import collections
import datetime as dt
import re

from pyspark.sql import functions as F

from feedconform.plans import deliveries, feeds
from feedconform.sources import tables as T


def test_redelivered_elements_match_a_brute_force_count(spark, odd_dir):
    rows = T.table(spark, odd_dir, "activity_xml").select("feed_file", "received_at", "xml").collect()
    first = {}
    for r in rows:
        key = (r["received_at"], r["feed_file"])
        first[r["xml"]] = min(first.get(r["xml"], key), key)
    want = collections.defaultdict(lambda: [0, 0, set()])
    for r in rows:
        w = want[(r["feed_file"], r["received_at"])]
        w[0] += 1
        f = first[r["xml"]]
        if f < (r["received_at"], r["feed_file"]):
            w[1] += 1
            w[2].add(f[1])
    want = {k: (n, rep, len(files)) for k, (n, rep, files) in want.items()}
    got = {(r["feed_file"], r["received_at"]): (r["elements"], r["repeated"], r["earlier_files"])
           for r in deliveries.redelivered_elements(spark, odd_dir).collect()}
    assert got == want
    assert any(rep > 0 for _, rep, _ in got.values())


def test_redelivered_elements_on_a_hand_built_feed(spark, tmp_path):
    # Made-up feed: a file, its partial re-send, and a later file sharing one element.
    t0 = dt.datetime(2026, 1, 1, 8, 0)
    rows = [
        (1, "a.xml", 1, t0, "<activity><userName>x</userName></activity>"),
        (2, "a.xml", 2, t0, "<activity><userName>y</userName></activity>"),
        (3, "a.xml", 3, t0, "<activity><userName>y</userName></activity>"),
        (4, "a-redo1.xml", 1, t0 + dt.timedelta(hours=1), "<activity><userName>y</userName></activity>"),
        (5, "b.xml", 1, t0 + dt.timedelta(days=1), "<activity><userName>x</userName></activity>"),
        (6, "b.xml", 2, t0 + dt.timedelta(days=1), "<activity><userName>z</userName></activity>"),
    ]
    df = spark.createDataFrame(rows, "element_id bigint, feed_file string, position int, received_at timestamp, "
                                     "xml string")
    df.write.parquet(str(tmp_path / "activity_xml.parquet"))
    got = {r["feed_file"]: (r["elements"], r["repeated"], r["earlier_files"])
           for r in deliveries.redelivered_elements(spark, str(tmp_path)).collect()}
    assert got == {"a.xml": (3, 0, 0), "a-redo1.xml": (1, 1, 1), "b.xml": (2, 1, 1)}


def test_late_activity_files_match_a_brute_force_count(spark, odd_dir):
    days = 7
    # The tests' session time zone is UTC, so this text is the UTC arrival date.
    v = feeds.activity_xml_validate(spark, odd_dir, keep=("feed_file", "received_at")) \
        .withColumn("arrived", F.date_format("received_at", "yyyy-MM-dd")).collect()
    want = collections.defaultdict(lambda: [0, 0, 0, 0, None])
    for r in v:
        w = want[(r["feed_file"], r["received_at"])]
        w[0] += 1
        if not r["_valid"]:
            continue
        w[1] += 1
        text = r["loggedInTime"]
        logged = None
        if text is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                logged = dt.date.fromisoformat(text)
            except ValueError:
                logged = None
        if logged is None:
            w[2] += 1
            continue
        lag = (dt.date.fromisoformat(r["arrived"]) - logged).days
        if lag > days:
            w[3] += 1
            w[4] = lag if w[4] is None else max(w[4], lag)
    got = {(r["feed_file"], r["received_at"]): [r["elements"], r["valid"], r["undated"], r["late"],
                                                r["max_lag_days"]]
           for r in deliveries.late_activity_files(spark, odd_dir, days).collect()}
    assert got == dict(want)
    assert any(w[3] > 0 for w in got.values())
