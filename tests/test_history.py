"""The history of descriptions does not depend on the order in which they arrive."""

import datetime
import itertools
import json

from feedconform.plans import history
from feedconform.sources import tables as T
from feedconform.sources.contracts import parse_contract

CONTRACT = parse_contract({"name": "r", "fields": [{"name": n, "type": ["null", "string"]} for n in (
    "user", "website", "activityTypeDescription", "signedInTime")]})
# Made up for the test: (file, line, second, description) of one user on one site.
LINES = [("a", 1, "01", "saw"), ("a", 2, "03", "saw"), ("b", 1, "02", "bought"), ("b", 2, "05", None), ("c", 1, "05", "left"),
         ("c", 2, "06", "left"), ("c", 3, "61", "never")]
EXPECTED = [("saw", "01", "02"), ("bought", "02", "03"), ("saw", "03", "05"), ("left", "05", None)]


def test_late_files_correct_the_history(spark, tmp_path):
    for turn, order in enumerate(itertools.islice(itertools.permutations("abc"), 0, 6, 2)):
        rows = [(f, n, datetime.datetime(2026, 1, 1 + order.index(f), 12), json.dumps({
            "user": "x", "website": "s", "activityTypeDescription": d, "signedInTime": f"2025-12-01 10:00:{second}"}))
            for f, n, second, d in LINES]
        lines = spark.createDataFrame(rows, "feed_file string, line_no int, received_at timestamp, line string")
        place = str(tmp_path / str(turn))
        for day in (1, 2, 2, 3, 3):
            history.load_date(lines, CONTRACT, place, datetime.date(2026, 1, day))
        found = sorted(history.current_history(spark, place).collect(), key=lambda r: r.valid_from)
        assert [(r.activityTypeDescription, r.valid_from[-2:], r.valid_to and r.valid_to[-2:]) for r in found] == EXPECTED


def test_periods_of_the_feed_follow_each_other(spark, odd_dir):
    pairs = {}
    for r in history.description_history(spark, odd_dir).collect():
        pairs.setdefault((r.user, r.website), []).append((r.valid_from, r.valid_to, r.activityTypeDescription))
    assert pairs
    for found in pairs.values():
        found.sort()
        assert [end for _, end, _ in found] == [start for start, _, _ in found[1:]] + [None]
        assert all(a[2] != b[2] for a, b in itertools.pairwise(found))


def test_each_load_gets_only_the_lines_of_its_date(spark, odd_dir, monkeypatch):
    given = []
    monkeypatch.setattr(history, "load_date", lambda lines, contract, place, date: given.append(lines.count()))
    monkeypatch.setattr(history, "current_history", lambda spark, place: None)
    history.description_history(spark, odd_dir)
    assert given and sum(given) == T.description_records(spark, odd_dir).count()
