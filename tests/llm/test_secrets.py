"""Secret spans against Python's regular expressions. All credentials here are made up for the tests."""

import base64
import hashlib
import random
import re

import pytest

from feedconform.llm.secrets import KINDS, document_secrets, find_secrets
from feedconform.llm.staging import documents

from .rows import frame, odd_texts

FORMS = (
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32))


def known_spans(text):
    return sorted((m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(FORMS)
                  for m in re.finditer(form, text or "") if len(m[group]) >= least)


def found_spans(docs):
    return {r.doc_id: [(s.begin, s.kind, s.end) for s in r.spans] for r in find_secrets(docs).collect()}


@pytest.mark.parametrize("table", [False, True])
def test_known_forms_equal_regular_expressions(spark, mid_dir, table):
    texts = odd_texts() | {
        50: "password=abcdefgh token: 'x1234567' Api_Key=\"short\" secret=token:abcdefghij",
        51: "é漢😀 AKIA" + "Z9" * 8 + " AKIA12 " + "0f" * 16 + "AKIA" + "7" * 12, 52: "0123456789abcdef" * 4,
        53: "PASSWD = token=abcdefgh.secret==12345678", 54: "TOKEN=" + "a1" * 3000}
    docs = documents(spark, mid_dir) if table else frame(spark, texts)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = found_spans(docs)
    assert {i: [s for s in spans if s[1] < 3] for i, spans in found.items()} == {i: known_spans(t) for i, t in texts.items()}


def test_report_of_the_table(spark, mid_dir):
    texts = {r.doc_id: r.text for r in documents(spark, mid_dir).select("doc_id", "text").collect()}
    for r in document_secrets(spark, mid_dir).collect():
        spans = known_spans(texts[r.doc_id])
        joined = [f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and not x.startswith("random")] == joined


def test_random_strings_pass_and_ordinary_ones_do_not(spark):
    rng = random.Random(2)
    texts, keys = {}, set(range(0, 400, 2))
    for i in range(400):
        raw = bytes(rng.randrange(256) for _ in range(36))
        plain = "/".join(rng.choice(["reports", "archive", "summary", "annual"]) for _ in range(6)) + "/2024"
        texts[i] = f"see {base64.b64encode(raw).decode() if i in keys else plain} there"
    found = {i for i, spans in found_spans(frame(spark, texts)).items() if any(s[1] == KINDS.index("random") for s in spans)}
    assert len(found & keys) >= 190 and not found - keys


def test_empty_table(spark):
    assert find_secrets(frame(spark, {})).collect() == []
