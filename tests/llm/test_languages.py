"""Language identification on held-out texts."""

import random

from feedconform.llm.languages import document_languages, fit_languages, identify_languages
from feedconform.llm.staging import documents

from .rows import frame, odd_texts


def test_held_out_accuracy(spark, mid_dir):
    labels = {r.doc_id: r.lang for r in documents(spark, mid_dir).select("doc_id", "lang").collect()}
    held_out = [r for r in document_languages(spark, mid_dir).collect() if r.held_out]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held_out) >= 0.97 * len(held_out) > 0
    assert all(0 <= r.score <= 1 for r in held_out)


def test_odd_texts_and_rare_labels(spark):
    rng = random.Random(0)
    words = {"aa": ["kala", "maka", "lakka"], "bb": ["stromf", "grund", "wurst"]}
    texts = {i: " ".join(rng.choice(words["bb" if i % 10 == 0 else "aa"]) for _ in range(20)) for i in range(100)}
    labelled = frame(spark, texts).drop("lang").selectExpr("*", "IF(doc_id % 10 = 0, 'bb', 'aa') AS lang")
    model = fit_languages(labelled)
    tried = {0: "grund wurst", 1: "maka kala", 2: None, 3: "", 4: "123 !?", 5: "漢"}
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, tried), model).collect()}
    assert found.pop(5) in words and found == {0: "bb", 1: "aa", 2: "und", 3: "und", 4: "und"}


def test_without_labels_or_rows(spark):
    docs = frame(spark, odd_texts())
    model = fit_languages(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), model).collect() == []
