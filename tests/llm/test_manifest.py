"""The manifest tree against a plain computation over all documents."""

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from feedconform.llm.manifest import build_manifest, folded, manifest_check, swapped
from feedconform.llm.staging import documents

from .rows import frame, odd_texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and per node the (before, after) digests of each level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            first = i // 16 * 16
            for leaf in below:
                paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        members = [sum(members[i:i + 16], []) for i in range(0, len(members), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r.doc_id is not None, r.doc_id, row_digest(r, r.text)))
        trees[name] = ordered, *climb([row_digest(r, r.text) for r in ordered])
    root, above = climb([trees[n][1] for n in names])
    return [(r, trees[n][1], root, path + up) for n, up in zip(names, above) for r, path in zip(trees[n][0], trees[n][2])]


def check(docs):
    expected = sorted((r.doc_id is not None, r.doc_id, row_digest(r, r.text), sub, root, path)
                      for r, sub, root, path in plain_manifest(docs.collect()))
    built = build_manifest(docs).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in built)
    assert sorted((r.doc_id is not None, r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof])
                  for r in built) == expected


def test_odd_rows(spark):
    docs = frame(spark, odd_texts()).withColumn("n_chars", F.char_length("text").cast("long"))
    check(docs)
    check(docs.union(docs))
    check(docs.where("doc_id = 3"))
    assert build_manifest(docs.where("false")).collect() == []


def test_sources_of_many_sizes(spark):
    """One source of several rounds with a short end, and many small ones."""
    sizes = {"large": 16 * 256 + 300, "full": 256, "one more": 257, "run": 16, None: 5} | {f"s{i}": 1 + i % 3 for i in range(20)}
    numbers = [(name, i) for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(numbers, "source string, doc_id long").selectExpr(
        "doc_id", "source", "'en' lang", "CAST(NULL AS long) n_chars", "concat('text ', doc_id) text")
    check(docs)


def test_rounds_reach_every_node(spark):
    """More rounds than the blocks of a small table need."""
    nodes = spark.range(16 ** 2 * 2 + 19).selectExpr("0 tree", "id place", "count(*) OVER () size", "sha2(string(id), 256) node")
    root, paths = climb([digest(str(i)) for i in range(16 ** 2 * 2 + 19)])
    for r in swapped(nodes, "tree").collect():
        assert (r.top, [tuple(p) for p in r.beside]) == (root, paths[r.place])


def test_altered_texts_are_noticed(spark, small_dir):
    rows = {r.doc_id: r for r in documents(spark, small_dir).collect()}
    expected = {r.doc_id: (sub, root, digest("".join(a + b for a, b in path)))
                for r, sub, root, path in plain_manifest(rows.values())}
    for r in manifest_check(spark, small_dir).collect():
        assert (r.subroot, r.root, r.proof_sha256) == expected[r.doc_id]
        text = rows[r.doc_id].text
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text or "")
        assert r.verified == (not altered) == (r.folded_root == r.root)
