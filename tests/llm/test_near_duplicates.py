"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from feedconform.llm import near_duplicates as near
from feedconform.llm.near_duplicates import near_duplicates
from feedconform.llm.staging import documents

from .rows import frame, odd_texts, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_pairs(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)} if len(sets) < 5000 else set()
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    texts = odd_texts()
    assert {tuple(r) for r in near_duplicates(frame(spark, texts)).collect()} == by_pairs(texts)


def test_groups_of_the_documents_table(spark, mid_dir):
    docs = documents(spark, mid_dir)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == by_pairs(texts)


def test_chain_of_edits_is_one_group(spark):
    words = [f"w{i}" for i in range(100)]
    texts = {}
    for i in range(12):
        texts[i] = " ".join(words)
        words[7 * i + 3] = f"edit{i}"
    result = {tuple(r) for r in near_duplicates(frame(spark, texts)).collect()}
    assert result == by_pairs(texts)
    assert {r[2] for r in result} == {0}


@pytest.mark.parametrize("portion", [near.PORTION_BYTES, 40_000])
def test_pairs_among_many_texts_of_common_passages(spark, monkeypatch, portion):
    """Texts made of the same few passages fill the same buckets; only pairs of them are similar.
    The groups are the same whether buckets are searched whole or in many portions."""
    monkeypatch.setattr(near, "PORTION_BYTES", portion)
    rng = random.Random(3)
    passages = [prose(rng, 60) for _ in range(3)]
    texts = {}
    for i in range(0, 240, 2):
        shared = [p for k, p in enumerate(passages) if (i // 2 + 1) % 7 >> k & 1]
        own = prose(rng, 25 + 30 * len(shared))
        texts[i] = " ".join([*shared, own])
        texts[i + 1] = texts[i] + " " + prose(rng, 6 + i % 9)
    result = {tuple(r) for r in near_duplicates(frame(spark, texts)).collect()}
    assert result == by_pairs(texts)
    assert len({r[2] for r in result}) > 100


def test_one_large_group_of_edits(spark):
    """Every text is an edit of one text; some are linked to few of the others, some to none."""
    rng = random.Random(8)
    words = prose(rng, 120).split()
    texts = {}
    for i in range(300):
        edited = list(words)
        for k in rng.sample(range(len(words)), rng.randint(1, 6)):
            edited[k] = f"edit{i}"
        texts[i] = " ".join(edited)
    result = {tuple(r) for r in near_duplicates(frame(spark, texts)).collect()}
    assert result == by_pairs(texts)
    assert len({r[2] for r in result}) > 1


def test_empty_table(spark):
    assert near_duplicates(frame(spark, {})).collect() == []
