"""Text scores against a plain Katz model held in dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedconform.llm.language_model import count_profile, discounts, score_texts
from feedconform.llm.staging import documents

from .rows import frame, odd_texts


class Katz:
    def __init__(self, texts):
        self.single, self.pair, self.after = Counter(), Counter(), defaultdict(set)
        for tokens in texts:
            self.single.update(tokens)
            for h, w in zip(["<s>", *tokens], tokens):
                self.pair[h, w] += 1
                self.after[h].add(w)
        self.total = sum(self.single.values())
        self.of_single = discounts(count_profile(np.array(list(self.single.values()) or [0])))
        self.of_pair = discounts(count_profile(np.array(list(self.pair.values()) or [0])))
        self.unseen = 1 - sum(self.kept(c, self.of_single) for c in self.single.values()) / max(self.total, 1)

    @staticmethod
    def kept(count, factors):
        return count * factors[min(count, 6) - 1]

    def alone(self, w):
        return self.kept(self.single[w], self.of_single) / self.total if self.single[w] else self.unseen

    def chance(self, h, w):
        if not self.after[h]:
            return self.alone(w)
        seen = sum(self.pair[h, x] for x in self.after[h])
        kept = sum(self.kept(self.pair[h, x], self.of_pair) for x in self.after[h])
        seen += seen - kept < 0.01
        if w in self.after[h]:
            return self.kept(self.pair[h, w], self.of_pair) / seen
        freed = 1 - kept / seen
        return freed / (1 - sum(self.alone(x) for x in self.after[h])) * self.alone(w)


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")] + ["</s>"]


def check(docs, texts, learn, **options):
    model = Katz([tokens(t) for i, t in texts.items() if learn(i)])
    n, v = model.total, len(model.single)
    rows = score_texts(docs, **options).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(model.single[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((model.single[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r.score == pytest.approx(sum(math.log10(model.chance(h, w)) for h, w in zip(["<s>", *own], own)), rel=1e-6)
    return model


@pytest.mark.parametrize("run_tokens", [300, 10**6])
def test_scores_of_odd_texts(spark, run_tokens):
    texts = odd_texts()
    docs = frame(spark, texts).selectExpr("*", "doc_id % 4 <> 0 AS learn")
    model = check(docs, texts, lambda i: i % 4, run_tokens=run_tokens)
    # Over all words and the unseen one, each history's probabilities sum to one.
    for history in ["<s>", "a", "one", "never seen"]:
        assert sum(model.chance(history, w) for w in [*model.single, "never seen"]) == pytest.approx(1)


def test_scores_of_the_table(spark, small_dir):
    docs = documents(spark, small_dir).selectExpr("*", "doc_id % 10 <> 0 AS learn")
    check(docs, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, lambda i: i % 10)


def test_new_word_after_a_history_of_frequent_words_only(spark):
    # Numbers of pairs that occur once, twice and so on, for which Good and Turing's estimate is usable.
    pairs = [n for n, count in enumerate((200, 60, 30, 18, 12, 8), 1) for _ in range(count)]
    texts = dict(enumerate([f"left{i} right{i}" for i, n in enumerate(pairs) for _ in range(n)] + ["often followed"] * 10))
    learned = len(texts)
    texts |= {learned: "often right1", learned + 1: "often new", learned + 2: "often followed"}
    docs = frame(spark, texts).selectExpr("*", f"doc_id < {learned} AS learn")
    model = check(docs, texts, lambda i: i < learned)
    assert model.of_pair[-1] == 1 and sum(model.chance("often", w) for w in [*model.single, "new"]) == pytest.approx(1)
    assert all(math.isfinite(r.score) for r in score_texts(docs).collect())


def test_nothing_to_learn_from_and_no_rows(spark):
    texts = odd_texts()
    docs = frame(spark, texts).selectExpr("*", "false AS learn")
    rows = score_texts(docs).collect()
    assert {(r.n_known, r.train_tokens, r.score) for r in rows} == {(0, 0, 0.0)}
    assert score_texts(docs.limit(0)).collect() == []
