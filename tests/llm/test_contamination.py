"""Benchmark leaks against a comparison of every window with every item."""

import re

from feedconform.llm.contamination import benchmark_leaks

from .rows import frame, odd_texts, prose

import random


def weighted(words):
    return {tuple(words[i:i + 5]): sum(map(len, words[i:i + 5])) for i in range(len(words) - 4)}


def by_windows(texts, items):
    found = set()
    for doc_id, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        for item_id, item in items.items():
            own = re.findall("[^\x20\x09-\x0d]+", (item or "").lower())
            target = weighted(own)
            for start in range(max(1, len(words) - len(own) + 1) if len(own) > 4 else 0):
                window = weighted(words[start:start + len(own)])
                common = sum(w for s, w in window.items() if s in target)
                if common and common / (sum((window | target).values())) >= 0.75:
                    found.add((doc_id, item_id))
                    break
    return found


def test_leaks_equal_those_of_all_windows(spark):
    rng = random.Random(3)
    items = {i: prose(rng, rng.randint(15, 50)) for i in range(12)} | {12: None, 13: "", 14: "too short", 15: "a b c d e"}
    items[16] = items[0]
    texts = odd_texts()
    for i in range(12):
        words = items[i].upper().split(" ")
        if i % 3 == 1:
            words[2] = "edited"
        if i % 3 == 2:
            words = words[:len(words) // 3]
        texts[100 + i] = f"{prose(rng, i * 5)}\n {' '.join(words)} \t{prose(rng, 30)}"
    texts[120], texts[121] = items[3], "a b c d"
    longest = max(range(12), key=lambda i: len(items[i]))
    texts[122] = items[longest].rsplit(" ", 1)[0]
    listed = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, words int")
    rows = benchmark_leaks(frame(spark, texts), listed).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == by_windows(texts, items)
    assert (122, longest) in {(r.doc_id, r.item_id) for r in rows}
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    assert {r.start for r in rows if r.doc_id == 103} == {15}


def test_items_that_share_an_id(spark):
    rng = random.Random(8)
    items = {i: prose(rng, 20 + i) for i in range(6)}
    texts = {i: f"{prose(rng, 30)} {item} {prose(rng, 10 * i)}" for i, item in items.items()}
    listed = spark.createDataFrame([(i // 2, t) for i, t in items.items()], "item_id long, text string")
    rows = benchmark_leaks(frame(spark, texts), listed).collect()
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in rows} == {(i, i // 2, 30, 1.0) for i in items}


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(frame(spark, odd_texts()), items).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_leaks(frame(spark, {}), one).collect() == []
