"""Removed passages against a dictionary of all 100-byte strings."""

import random

import numpy as np
import pytest

from feedconform.llm import repeated_passages
from feedconform.llm.repeated_passages import merge_runs, remove_repeated_passages, shared_prefixes
from feedconform.llm.staging import documents

from .rows import frame, odd_texts, prose


def by_dictionary(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            window = hash(raw[i:i + 100])
            if window in seen:
                gone[i:i + 100] = True
            seen.add(window)
        runs = int(np.diff(np.r_[0, gone.astype(int)]).clip(0).sum())
        result[doc_id] = (len(raw), int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return result


def found(docs, **options):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, **options).collect()}


@pytest.mark.parametrize("run_anchors", [40, 250_000])
def test_removed_bytes_of_odd_texts(spark, run_anchors):
    rng = random.Random(9)
    shared = prose(rng, 60)
    texts = odd_texts() | {50 + i: prose(rng, 20) + shared[i * 9:i * 9 + 95 + i] + prose(rng, 20) for i in range(16)}
    texts |= {80: "ab" * 400, 81: "\0" * 150, 82: "b" + "ab" * 90, 83: "é漢" * 90 + shared, 84: shared[:100], 85: shared[1:100]}
    assert found(frame(spark, texts), run_anchors=run_anchors) == by_dictionary(texts)


def test_removed_bytes_of_the_table(spark, mid_dir):
    docs = documents(spark, mid_dir)
    assert found(docs) == by_dictionary({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_merged_runs_are_sorted():
    rng = np.random.default_rng(4)
    texts = np.sort(rng.integers(0, 2, (200, repeated_passages.WIDTH), dtype=np.uint8), 1)
    runs = []
    for part in np.array_split(texts, 7):
        ordered = np.array([np.frombuffer(x, np.uint8) for x in sorted(map(bytes, part))])
        runs.append(([x.tobytes() for x in ordered], shared_prefixes(ordered).tolist()))
    order, shared = merge_runs(runs)
    merged = [runs[run][0][at] for run, at in order]
    assert merged == sorted(map(bytes, texts))
    assert shared == shared_prefixes(np.array([np.frombuffer(x, np.uint8) for x in merged])).tolist()


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, {})).collect() == []
