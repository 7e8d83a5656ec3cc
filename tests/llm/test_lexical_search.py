"""Search results against scores of every document, computed one by one."""

import math
import random
import re
from collections import Counter

from feedconform.llm import lexical_search
from feedconform.llm.lexical_search import benchmark_matches, search_documents
from feedconform.llm.staging import documents

from .rows import frame, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_score(docs, items, best=50):
    counts = [(d, Counter(TERM.findall((text or "").translate(LOWER)))) for d, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for item, terms in queries.items():
        scored = []
        for (doc, c), n in zip(counts, sizes):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // n_terms)))
                        for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc is not None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=str)


def check(docs, items, best=50):
    found = search_documents(docs, items, best).collect()
    expected = every_score([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], best)
    assert sorted((tuple(r) for r in found), key=str) == expected


def test_odd_rows(spark):
    docs = frame(spark, odd_texts())
    texts = [odd_texts()[3], "one two", None, "", "...", "é 漢字, END", "a shared LINE", "word@nobody`uses", odd_texts()[33]]
    items = spark.createDataFrame([*enumerate(texts), (1, "more: line"), (None, "one")], "item_id long, text string")
    check(docs, items)
    check(docs.union(docs).union(docs.selectExpr("NULL", *docs.columns[1:])), items, best=3)
    assert search_documents(docs.where("false"), items).collect() == []
    assert search_documents(docs, items.where("false")).collect() == []


def test_long_intervals_are_split(spark, monkeypatch):
    """Many documents of few words, with copies, so that shards are much longer than what is scored whole."""
    rng = random.Random(1)
    words = prose(rng, 60).split()
    texts = {i: " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(1, 40))) for i in range(1500)}
    texts |= {i: texts[7] for i in range(1500, 1700)}
    items = spark.createDataFrame([(i, " ".join(rng.sample(words, 6))) for i in range(30)] + [(30, texts[7])],
                                  "item_id long, text string")
    check(frame(spark, texts), items, best=5)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    check(frame(spark, texts), items, best=5)


def test_whole_table(spark, small_dir):
    docs, items = documents(spark, small_dir), spark.read.parquet(f"{small_dir}/benchmark.parquet")
    expected = every_score([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted((tuple(r) for r in benchmark_matches(spark, small_dir).collect()), key=str) == expected
