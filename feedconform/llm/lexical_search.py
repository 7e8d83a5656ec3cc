"""Find the documents that match each query text best, by weighted terms.

Documents are indexed in shards, by length, with one posting list per query term.
A sparse table over each list answers at once which document in an interval has the
highest impact. The search takes an interval of documents, bounds what any of them
can score by the sum of these maxima, scores the document with the highest single
impact and splits the interval there. Intervals with the highest bounds come
first, and those below the results found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedconform.llm.staging import documents, staged
from feedconform.llm.words import slices, split_words

BEST = 50
# Shards hold about this much text, and queries are taken in blocks of this size.
SHARD_BYTES = 16 << 20
QUERY_BYTES = 32 << 20
# Intervals this short are scored whole; per query, this many are opened at once.
SHORT, WIDTH = 32, 16
QUERIES_AT_ONCE = 256
NO_ID = -1 << 63

# A term is a run of letters, digits and characters beyond ASCII; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SHARD = ("n_docs long, n_terms long, terms array<int>, holders array<int>, "
          "doc_ids binary, sizes binary, keys binary, counts binary")


def folded(texts: pa.Array) -> pa.Array:
    """The texts with everything that is not part of a term replaced by blanks."""
    valid, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_FOLD)) if data else data
    return pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, data], offset=texts.offset)


def _shards(vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists of the vocabulary, one row for each shard. ``keys`` orders the
    postings by term, then by the document's place in the shard."""
    for batch in batches:
        batch = pa.RecordBatch.from_arrays([batch["doc_id"], folded(batch["text"])], ["doc_id", "text"])
        for rows in slices([batch], size=SHARD_BYTES):
            offsets, words = split_words(rows["text"], lower=False)
            sizes = np.diff(offsets)
            by_size = np.argsort(sizes, kind="stable")
            place = np.empty(len(sizes), np.int64)
            place[by_size] = np.arange(len(sizes))
            codes = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            keys = (codes.astype(np.int64) * len(sizes) + np.repeat(place, sizes))[codes >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            terms, holders = np.unique(keys // len(sizes), return_counts=True)
            ids = pc.fill_null(rows["doc_id"].cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((sizes > 0).sum())]), pa.array([len(words)]),
                 pa.array([terms], pa.list_(pa.int32())), pa.array([holders], pa.list_(pa.int32())),
                 *(pa.array([a.tobytes()], pa.binary()) for a in
                   (ids[by_size], sizes[by_size], np.diff(keys, prepend=0), counts.astype(np.int32)))],
                [c.split()[0] for c in _SHARD.split(", ")])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts .. starts + sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Postings:
    """The posting lists of one shard with their impacts and maxima."""

    keys: np.ndarray
    impact: np.ndarray
    n_docs: int

    def __post_init__(self) -> None:
        # maxima[k][i]: the position of the highest impact among i .. i + 2^k.
        self.maxima = [np.arange(len(self.keys), dtype=np.int32)]
        step = 1
        while 2 * step <= min(self.n_docs, len(self.keys)):
            low = self.maxima[-1][:-step]
            high = self.maxima[-1][step:]
            self.maxima.append(np.where(self.impact[low] >= self.impact[high], low, high))
            step *= 2
        # One flat table, so that ranges of all lengths are looked up together.
        self.level = np.r_[0, np.cumsum([len(m) for m in self.maxima])]
        self.flat = np.concatenate(self.maxima)
        del self.maxima

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The position of the highest impact in each (not empty) range."""
        k = np.frexp((end - start).astype(np.float64))[1] - 1
        a, b = self.flat[self.level[k] + start], self.flat[self.level[k] + end - (1 << k)]
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def ranges(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = terms * self.n_docs
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)


class Search:
    """Best-first search of one shard for several queries at once."""

    def __init__(self, postings: Postings, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, best: int) -> None:
        self.postings, self.ids, self.best = postings, ids, best
        self.first, self.n_terms, self.terms = offsets[:-1], np.diff(offsets), terms
        self.found = np.zeros((3, 0), np.int64)
        self.least = np.ones(len(self.first), np.int64)

    def _terms(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each (interval, term of its query): the interval's number and the term."""
        n = self.n_terms[query]
        return np.repeat(np.arange(len(query)), n), self.terms[ragged(self.first[query], n)]

    def bounded(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Intervals as rows (query, low, high, bound, document to split at); those that hold no term are left out."""
        row, terms = self._terms(query)
        start, end = self.postings.ranges(terms, low[row], high[row])
        held = end > start
        row, top = row[held], self.postings.highest(start[held], end[held])
        impact = self.postings.impact[top]
        bound = np.zeros(len(query), np.int64)
        np.add.at(bound, row, impact)
        # The last of a row's postings in ascending order of impact is its highest.
        order = np.lexsort((impact, row))
        split = low.copy()
        split[row[order]] = self.postings.keys[top[order]] % self.postings.n_docs
        return np.stack([query, low, high, bound, split])[:, bound > 0]

    def score(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Score all documents of the intervals and keep the best."""
        row, terms = self._terms(query)
        start, end = self.postings.ranges(terms, low[row], high[row])
        at = ragged(start, end - start)
        width = high - low
        base = np.cumsum(width) - width
        doc = self.postings.keys[at] % self.postings.n_docs
        row = np.repeat(row, end - start)
        scores = np.zeros(width.sum(), np.int64)
        np.add.at(scores, base[row] + doc - low[row], self.postings.impact[at])
        hit = np.flatnonzero(scores)
        found = np.stack([np.repeat(query, width)[hit], scores[hit], self.ids[ragged(low, width)[hit]]])
        found = np.concatenate([self.found, found[:, found[1] >= self.least[found[0]]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.best]
        last = found[:, rank == self.best - 1]
        self.least[last[0]] = last[1]

    def run(self) -> np.ndarray:
        """Rows (query, score, doc_id) of the best documents."""
        everything = np.arange(len(self.first))
        waiting = self.bounded(everything, np.zeros_like(everything), np.full_like(everything, self.postings.n_docs))
        while waiting.shape[1]:
            waiting = waiting[:, waiting[3] >= self.least[waiting[0]]]
            waiting = waiting[:, np.lexsort((-waiting[3], waiting[0]))]
            rank = np.arange(waiting.shape[1]) - np.searchsorted(waiting[0], waiting[0])
            opened, waiting = waiting[:, rank < WIDTH], waiting[:, rank >= WIDTH]
            query, low, high, _, split = opened
            short = high - low <= SHORT
            self.score(query, np.where(short, low, split), np.where(short, high, split + 1))
            query, low, high, split = query[~short], low[~short], high[~short], split[~short]
            query, low, high = np.r_[query, query], np.r_[low, split + 1], np.r_[split, high]
            some = high > low
            waiting = np.concatenate([waiting, self.bounded(query[some], low[some], high[some])], axis=1)
        return self.found


def _search(weights: np.ndarray, total: tuple[int, int], offsets: np.ndarray, terms: np.ndarray, best: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_docs, n_terms = total
    for batch in batches:
        for ids, sizes, keys, counts in zip(*(batch[c].to_pylist() for c in ("doc_ids", "sizes", "keys", "counts"))):
            ids, sizes, counts = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64), np.frombuffer(counts, np.int32)
            keys = np.cumsum(np.frombuffer(keys, np.int64))
            if not len(keys):
                continue
            counts = counts.astype(np.int64)
            length = 50 + 50 * sizes * n_docs // n_terms
            impact = weights[keys // len(ids)] * (1_000_000_000 * counts // (1000 * counts + 20 * length[keys % len(ids)]))
            postings = Postings(keys, impact, len(ids))
            for first in range(0, len(offsets) - 1, QUERIES_AT_ONCE):
                part = offsets[first:first + QUERIES_AT_ONCE + 1]
                query, score, doc = Search(postings, ids, part, terms, best).run()
                yield pa.RecordBatch.from_arrays([pa.array(query + first), pa.array(score), pa.array(doc)],
                                                 ["query", "score", "doc_id"])


def _weights(shards: DataFrame, size: int) -> tuple[np.ndarray, tuple[int, int]]:
    """Each term's weight, and the numbers of documents with a term and of all terms."""
    n_docs, n_terms = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(size, np.int64)
    held = shards.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n"))
    for term, n in held.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    return weights, (n_docs, n_terms)


def _block(docs: DataFrame, queries: list, best: int) -> DataFrame:
    """Search for one block of (item_id, text) rows. Rows that share an id are one query."""
    spark = docs.sparkSession
    names = list(dict.fromkeys(q.item_id for q in queries))
    number = {n: i for i, n in enumerate(names)}
    offsets, words = split_words(folded(pa.array([q.text for q in queries], pa.string())), lower=False)
    coded = words.dictionary_encode()
    owner = np.repeat([number[q.item_id] for q in queries], np.diff(offsets)).astype(np.int64)
    pairs = np.unique(np.stack([owner, coded.indices.to_numpy(zero_copy_only=False)]), axis=1)
    starts = np.searchsorted(pairs[0], np.arange(len(names) + 1))
    vocabulary = coded.dictionary
    shards = staged(docs.select("doc_id", "text").mapInArrow(lambda b: _shards(vocabulary, b), _SHARD), "search-shards")
    weights, total = _weights(shards, len(vocabulary))
    hits = shards.mapInArrow(lambda b: _search(weights, total, starts, pairs[1], best, b),
                             "query long, score long, doc_id long")
    hits = hits.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    ranked = hits.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))).where(F.col("rank") <= best)
    items = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "query long, item_id long")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each query text.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``; other
    columns are ignored. A term counts more the fewer documents hold it and the more often a
    document does, less so in long documents. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores are ordered by ``doc_id``, NULL first. Documents
    without any of the terms are left out, so a query may have fewer rows or none. NULL and
    empty texts have no terms. Rows of ``queries`` with the same ``item_id`` are one query;
    documents that repeat are ranked as often as they occur. An empty table gives an empty
    result.

    Queries are taken in blocks of about 32 MB of text, which go to all executors; each
    block reads the documents once.
    """
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    results = [_block(docs, queries.select("item_id", "text").where(F.pmod(F.hash("item_id"), F.lit(blocks)) == i).collect(), best)
               for i in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each item of the ``benchmark`` table."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
