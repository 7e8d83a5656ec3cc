"""Left join semantics, the sample result, and the join reports against brute force."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from feedconform.operators import join as J
from feedconform.plans import joins
from feedconform.plans.export import joined_codes

KEYS = (("websiteName", "website"), ("userName", "user"))


def test_two_activity_sample(spark):
    # Made-up two-row feeds: each activity finds exactly one description.
    acts = spark.createDataFrame([("nadia.k", "garden.example", 4), ("orsolya", "trains.example", 3)],
                                 "userName string, websiteName string, activityTypeCode int")
    descs = spark.createDataFrame([("orsolya", "trains.example", "Shared"), ("nadia.k", "garden.example", "Rated")],
                                  "user string, website string, activityTypeDescription string")
    rows = sorted(tuple(r) for r in joined_codes(acts, descs).collect())
    assert rows == [(3, "Shared"), (4, "Rated")]


def test_left_join_keys(spark):
    # Made-up rows: NULL keys, a key in another case, a repeated right key.
    acts = spark.createDataFrame(
        [(1, "u", "s"), (2, None, "s"), (3, "U", "s"), (4, "v", "s"), (5, "w", None)],
        "element_id int, userName string, websiteName string")
    descs = spark.createDataFrame([("u", "s", "a"), ("v", "s", "b"), ("v", "s", "c"), (None, "s", "d")],
                                  "user string, website string, activityTypeDescription string")
    got = collections.Counter((r["element_id"], r["activityTypeDescription"])
                              for r in J.left_join(acts, descs, KEYS).collect())
    assert got == collections.Counter({(1, "a"): 1, (2, None): 1, (3, None): 1, (4, "b"): 1, (4, "c"): 1,
                                       (5, None): 1})
    assert sorted(r["element_id"] for r in J.unmatched(acts, descs, KEYS).collect()) == [2, 3, 5]


def test_join_reports_against_brute_force(spark, odd_dir):
    acts = joins.valid_activities(spark, odd_dir, keep=("element_id", "feed_file")).collect()
    descs = joins.valid_descriptions(spark, odd_dir).collect()
    index = collections.Counter((d["website"], d["user"]) for d in descs
                                if d["website"] is not None and d["user"] is not None)
    left = joins.left_join(spark, odd_dir).count()
    want_rows = sum(max(1, index[(a["websiteName"], a["userName"])]) for a in acts)
    assert left == want_rows
    rate = {r["websiteName"]: r for r in joins.join_match_rate_by_site(spark, odd_dir).collect()}
    per_site = collections.defaultdict(lambda: [0, 0, 0])
    for a in acts:
        n = index[(a["websiteName"], a["userName"])]
        s = per_site[a["websiteName"]]
        s[0] += 1
        s[1] += 1 if n else 0
        s[2] += max(1, n)
    assert set(rate) == set(per_site)
    for site, (n, m, j) in per_site.items():
        r = rate[site]
        assert (r["activities"], r["matched"], r["unmatched"], r["joined_rows"]) == (n, m, n - m, j)
    unmatched = {r["element_id"] for r in joins.unmatched_activities(spark, odd_dir).collect()}
    assert unmatched == {a["element_id"] for a in acts if index[(a["websiteName"], a["userName"])] == 0}


def test_description_key_conflicts_against_brute_force(spark, odd_dir):
    descs = joins.valid_descriptions(spark, odd_dir).collect()
    groups = collections.defaultdict(list)
    for d in descs:
        if d["user"] is not None and d["website"] is not None:
            groups[(d["user"], d["website"])].append(d["activityTypeDescription"])
    want = {k: (sorted({x for x in v if x is not None}), len(v)) for k, v in groups.items()
            if len({x for x in v if x is not None}) >= 2}
    got = {(r["user"], r["website"]): (list(r["descriptions"]), r["records"])
           for r in joins.description_key_conflicts(spark, odd_dir).collect()}
    assert got == want


def test_description_coverage_by_user_matches_a_brute_force_count(spark, odd_dir):
    acts = joins.valid_activities(spark, odd_dir, keep=()).select("userName", "websiteName").collect()
    descs = joins.valid_descriptions(spark, odd_dir).select("user", "website").collect()
    matches = collections.Counter((d["website"], d["user"]) for d in descs
                                  if d["website"] is not None and d["user"] is not None)
    want = {}
    for a in acts:
        w = want.setdefault(a["userName"], {"activities": 0, "sites": set(), "described": set(), "joined": 0})
        w["activities"] += 1
        m = matches.get((a["websiteName"], a["userName"]), 0) if a["websiteName"] is not None else 0
        w["joined"] += max(m, 1)
        if a["websiteName"] is not None:
            w["sites"].add(a["websiteName"])
            if m:
                w["described"].add(a["websiteName"])
    want = {u: (w["activities"], len(w["sites"]), len(w["described"]),
                len(w["described"]) / len(w["sites"]) if w["sites"] else None, w["joined"])
            for u, w in want.items()}
    got = {r["userName"]: (r["activities"], r["sites"], r["described_sites"], r["described_share"], r["joined_rows"])
           for r in joins.description_coverage_by_user(spark, odd_dir).collect()}
    assert got == want
    total = sum(v[4] for v in got.values())
    assert total == joins.left_join(spark, odd_dir).count()


def real(text, layout):
    try:
        return dt.datetime.strptime(text, layout) if text and len(text) in (10, 19) and text.isascii() else None
    except ValueError:
        return None


def latest(descs, site, user, date):
    """The description current on ``date``, by looking at every one."""
    known = [d for d in descs if site is not None and user is not None and (d["website"], d["user"]) == (site, user)
             and real(d["signedInTime"], "%Y-%m-%d %H:%M:%S") and date
             and real(d["signedInTime"], "%Y-%m-%d %H:%M:%S").date() <= date.date()]
    best = max(known, key=lambda d: (d["signedInTime"], d["desc_file"], d["desc_line"]), default=None)
    return (best["activityTypeDescription"], best["signedInTime"]) if best else (None, None)


def test_join_as_of_takes_the_current_description(spark, odd_dir):
    acts = joins.valid_activities(spark, odd_dir).where("element_id % 7 = 0").collect()
    descs = joins.valid_descriptions(spark, odd_dir).collect()
    want = {a["element_id"]: (a["activityTypeCode"], *latest(descs, a["websiteName"], a["userName"],
                                                            real(a["loggedInTime"], "%Y-%m-%d"))) for a in acts}
    rows = joins.activity_join_as_of(spark, odd_dir).collect()
    assert len(rows) == joins.valid_activities(spark, odd_dir).count() == len({r["element_id"] for r in rows})
    got = {r["element_id"]: tuple(r)[1:] for r in rows if r["element_id"] in want}
    assert got == want and any(v[2] for v in want.values())


def test_join_as_of_ties_and_missing_values(spark):
    # Made-up rows: ties on the date and on everything but the last order column, NULL keys and dates.
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 4), (3, "a", 9), (4, "b", 9), (5, None, 9), (6, "a", None), (7, "a", 5)],
                                 "id int, k string, day int")
    right = spark.createDataFrame([("a", 5, "x", 1), ("a", 5, "y", 2), ("a", 7, None, 1), (None, 1, "n", 1), ("b", 10, "z", 1),
                                   ("a", None, "q", 9)], "key string, since int, what string, line int")
    got = J.join_as_of(left, right, [("k", "key")], F.col("day"), F.col("since"), ["line"], ["what", "since"])
    assert sorted((r.id, r.what, r.since) for r in got.collect()) == [
        (1, "y", 5), (2, None, None), (3, None, 7), (4, None, None), (5, None, None), (6, None, None), (7, "y", 5)]


def test_near_miss_keys_against_brute_force(spark, mid_dir):
    pairs = collections.Counter((a["userName"], a["websiteName"]) for a in joins.valid_activities(spark, mid_dir).collect()
                                if None not in (a["userName"], a["websiteName"]))
    described = collections.Counter((d["user"], d["website"]) for d in joins.valid_descriptions(spark, mid_dir).collect()
                                    if None not in (d["user"], d["website"]))
    alike = collections.defaultdict(list)
    for pair in described:
        alike[tuple(part.strip(" \t\r\n").lower() for part in pair)].append(pair)
    want = {(*pair, *near, n, described[near]) for pair, n in pairs.items() if pair not in described
            for near in alike[tuple(part.strip(" \t\r\n").lower() for part in pair)]}
    assert {tuple(r) for r in joins.near_miss_join_keys(spark, mid_dir).collect()} == want and want
