"""Licences by notice and by directory."""

import math
import random
from collections import Counter
from pathlib import Path

from feedconform.llm import licenses
from feedconform.llm.licenses import LEAST_COSINE, NOTICES, find_licenses, most_unknown, notice_terms, notice_vectors, similar_runs

from .rows import frame, odd_texts


def read_text(name):
    return (Path(licenses.__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")


def licences(spark, files):
    rows = [(i, path, text, "x") for i, (path, text) in files.items()]
    table = spark.createDataFrame(rows, "doc_id long, path string, text string, license string")
    return {r.doc_id: (r.license, r.inherited_from) for r in find_licenses(table).collect()}


def test_every_notice_is_recognised(spark):
    files = {i: (f"d{i}/a", f"some words first\n// {text.upper()}.\nmore") for i, text in enumerate(NOTICES.values())}
    assert licences(spark, files) == {i: (name, None) for i, name in enumerate(NOTICES)}


def test_nearest_licence_file_covers_files_below(spark):
    body = "plain text of a file that says nothing about its terms of use at all"
    mit, gpl = NOTICES["MIT"], NOTICES["GPL-3.0"]
    files = {1: ("LICENSE", mit), 2: ("lib/a/b.txt", body), 3: ("lib/sub/COPYING", gpl + "."), 4: ("lib/sub/x/y/z", None),
             5: ("lib/sub", ""), 6: ("lib/sub/own", f"{body * 9}\n{NOTICES['Apache-2.0']}"), 7: (None, body),
             8: ("libs/sub/q", body)}
    assert licences(spark, files) == {
        1: ("MIT", None), 2: ("MIT", ""), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "lib/sub"), 5: ("MIT", ""),
        6: ("Apache-2.0", None), 7: (None, None), 8: ("MIT", "")}


def test_odd_texts_hold_no_notice(spark):
    table = frame(spark, odd_texts()).withColumnRenamed("source", "path")
    rows = find_licenses(table).collect()
    assert len(rows) == len(odd_texts()) and not any(r.license for r in rows)
    assert find_licenses(table.limit(0)).collect() == []


def test_long_lines_beside_a_notice(spark):
    dotted, long = "a.b-" * 50000, "licensed under the license of " * 20000
    files = {1: ("d/a", f"{dotted}\n{NOTICES['MIT']}\n{long}"), 2: ("e/b", dotted), 3: ("e/c", long)}
    assert licences(spark, files) == {1: ("MIT", None), 2: (None, None), 3: (None, None)}


def test_statements_headers_and_full_texts(spark):
    mit, gpl, apache = (read_text(x) for x in ("MIT", "GPL-3.0", "Apache-2.0"))
    header = "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation"
    files = {1: ("a/x", "plain words\nReleased under the MIT License.\nmore words"), 2: ("b/x", " ".join(mit.split())),
             3: ("c/x", f"# This is free software: you can redistribute it and/or modify\n{header}"),
             4: ("d/LICENSE", gpl), 5: ("d/e/x", "nothing about terms"), 6: ("f/x", apache),
             7: ("g/x", "some words, then: licensed under\nthe Apache\nLicense, Version\n2.0 and more words"),
             8: ("h/x", read_text("GPL-2.0")), 9: ("i/x", "a license is a permission to use a work")}
    assert licences(spark, files) == {
        1: ("MIT", None), 2: ("MIT", None), 3: ("GPL-3.0", None), 4: ("GPL-3.0", None), 5: ("GPL-3.0", "d"),
        6: ("Apache-2.0", None), 7: ("Apache-2.0", None), 8: ("GPL-2.0", None), 9: (None, None)}


def test_every_statement_header_and_passage_is_found(spark):
    notices = notice_terms()
    texts = {i: "ordinary words before " + " ".join(terms) + " and after" for i, (_, terms) in enumerate(notices)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in similar_runs(table).where("cosine > 0.999").collect()}
    assert {(i, name) for i, (name, _) in enumerate(notices)} <= found


def test_runs_equal_a_comparison_of_every_window_with_every_notice(spark):
    rng = random.Random(9)
    notices, (vectors, idf, unknown) = notice_terms(), notice_vectors()
    texts = {}
    for i in range(12):
        words = ["plain"] * rng.randrange(70) + rng.choice(notices)[1] + ["text"] * rng.randrange(9)
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = rng.choice(["edited", "the", "work"])
        texts[i] = words
    expected = set()
    for i, words in texts.items():
        for name, size, _, weights in vectors:
            for at in range(max(0, len(words) - size) + 1):
                run = {t: n * idf.get(t, unknown) for t, n in Counter(words[at:at + size]).items()}
                cosine = sum(v * weights.get(t, 0) for t, v in run.items()) / math.sqrt(sum(v * v for v in run.values()))
                if cosine >= LEAST_COSINE:
                    expected.add((i, name, at, at + min(size, len(words))))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {(r.doc_id, r.license, r.begin, r.end) for r in similar_runs(table).collect()} == expected


def test_short_notice_covers_only_its_own_file(spark):
    files = {1: ("src/a", "Released under the CC BY 4.0"), 2: ("src/b", "no word about terms"),
             3: ("lib/LICENSE.md", "Released under the CC BY 4.0"), 4: ("lib/b", "no word about terms")}
    assert licences(spark, files) == {1: ("CC-BY-4.0", None), 2: (None, None), 3: ("CC-BY-4.0", None), 4: ("CC-BY-4.0", "lib")}


def test_texts_are_searched_without_a_shuffle(spark):
    table = spark.createDataFrame([(1, "the terms of the work are free")], "doc_id long, text string")
    plan = similar_runs(table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastExchange" in plan


def test_runs_with_too_many_unknown_words_are_never_similar():
    rng, near = random.Random(4), 0
    vectors, idf, unknown = notice_vectors()
    for name, size, _, weights in vectors * 5:
        most = most_unknown(size, weights, idf, unknown)
        # The heaviest terms, once or repeated, leave the most room for unknown words.
        heavy = sorted(weights, key=weights.get, reverse=True)[:rng.randrange(1, len(weights) + 1)]
        for extra in range(size):
            run = Counter((heavy * size)[:size - extra])
            norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in run.items()) + extra * unknown ** 2)
            if sum(n * idf[t] * weights[t] for t, n in run.items()) >= LEAST_COSINE * norm:
                assert extra <= most, (name, size, extra)
                near += extra == most
    assert near > 100


def test_a_row_that_comes_twice_keeps_its_notice(spark):
    rows = [(1, "some words, released under the MIT License")] * 2
    found = similar_runs(spark.createDataFrame(rows, "doc_id long, text string")).where("cosine > 0.999").collect()
    assert {(r.license, r.begin, r.end) for r in found} == {("MIT", 2, 7)}
