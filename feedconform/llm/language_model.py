"""Score texts with a Katz backoff model of word pairs.

The text is cut into runs of some million tokens, whose words are numbered within
the run. Counting and scoring is an exchange between runs and table parts: a run
sends each part its distinct words (then word pairs) with their counts in training
texts, the part adds up the counts of all runs and answers each run with the totals
of what it sent. So each distinct pair of a run travels once, however often it
occurs, and no part of the model is ever held whole.

Counts up to five are discounted as Good and Turing estimate. What the discounts
free is given to unseen words, and after each history to the words not seen there,
in proportion to their own probability; both sums are exact. A history that was only
followed by frequent words frees nothing, so one more occurrence is added to it, for
the words not seen there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.languages import held_out
from feedconform.llm.staging import documents, exchange_parts, staged
from feedconform.llm.words import hash_words, mix, slices, split_words

FOLDS = 10
RUN_TOKENS = 2_000_000
DISCOUNTED = 5
# A history that frees a smaller part of one occurrence than this counts as freeing nothing.
LEAST_FREED = 0.01
# The end of a text is a token; its begin is a history only.
END, BEGIN = np.uint64(1), np.uint64(2)
SMOOTHING = 0.1
_RUN = "run long, docs binary, sizes binary, learn binary, words binary, tokens binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array by byte planes, as the upper bytes are mostly alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(3).compress(np.ascontiguousarray(planes).tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The factor for each count from 1 to 5 and, last, for larger ones.

    ``counts_of_counts`` tells how many entries occur once, twice and so on up to six
    times. Where Good and Turing's estimate is not usable (small or artificial
    corpora), half an occurrence is taken off instead, and 5 % of larger counts.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = counts_of_counts.astype(float)
    if (n > 0).all():
        rest = (DISCOUNTED + 1) * n[-1] / n[0]
        factors = ((r + 1) * n[1:] / (r * n[:-1]) - rest) / (1 - rest) if rest < 1 else np.zeros(DISCOUNTED)
        if ((factors > 0) & (factors < 1)).all():
            return np.r_[factors, 1.0]
    return np.r_[(r - 0.5) / r, 0.95]


def count_profile(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.r_[0.0, factors][np.minimum(counts, DISCOUNTED + 1)]


def _tokenised(run_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of documents: ids, token counts and whether to learn from them, words and tokens."""
    held: list[tuple] = []
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32

    def run() -> pa.RecordBatch:
        docs, sizes, learn, hashes = (np.concatenate([h[i] for h in held]) for i in range(4))
        held.clear()
        words, tokens = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), *(pa.array([pack(x)], pa.binary()) for x in (
                docs, sizes, learn, words, tokens.astype(np.int32)))],
            ["run", "docs", "sizes", "learn", "words", "tokens"])

    for part in slices(batches):
        offsets, words = split_words(part["text"])
        hashes = hash_words(words)
        hashes[hashes <= BEGIN] = 3
        held.append((part["doc_id"].to_numpy(), np.diff(offsets) + 1,
                     part["learn"].to_numpy(zero_copy_only=False).astype(np.uint8), np.insert(hashes, offsets[1:], END)))
        if sum(len(h[3]) for h in held) >= run_tokens:
            yield run()
            number += 1
    if held:
        yield run()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One run at a time, as each holds some megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def _dealt(run: int, parts: np.ndarray, count: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with the share of each column that goes there."""
    rows = [(i, at) for i in range(count) if len(at := np.flatnonzero(parts == i))]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([run] * len(rows), pa.int64()),
         *(pa.array([pack(c[at]) for _, at in rows], pa.binary()) for c in columns)],
        ["part", "run", *"abcd"[:len(columns)]])


def _gathered(size: int, parts: np.ndarray, answers: list[dict], column: str, kind: type) -> np.ndarray:
    """Put the parts' answers back into the order of what was sent."""
    out = np.zeros(size, kind)
    for answer in answers:
        out[parts == answer["part"]] = unpack(answer[column], kind)
    return out


def _send_words(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        words = unpack(row["words"], np.uint64)
        learn = np.repeat(unpack(row["learn"], np.uint8), unpack(row["sizes"], np.int64))
        counts = np.bincount(unpack(row["tokens"], np.int32), learn, len(words)).astype(np.int64)
        yield _dealt(row["run"], (mix(words) % np.uint64(count)).astype(np.int64), count, words, counts)


def _count_words(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    keys = [unpack(r["a"], np.uint64) for r in rows]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([unpack(r["b"], np.int64) for r in rows])).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    profile = [*count_profile(totals).tolist(), int((totals > 0).sum()), int(totals.sum())]
    return pa.table({"part": pa.array([r["part"] for r in rows], pa.int32()), "run": pa.array([r["run"] for r in rows], pa.int64()),
                     "counts": pa.array([pack(a) for a in answers], pa.binary()), "histories": pa.array([None] * len(rows), pa.binary()),
                     "profile": pa.array([profile] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})


class Pairs:
    """The distinct word pairs of a run, by history."""

    def __init__(self, row: dict, count: int) -> None:
        self.words = np.r_[unpack(row["words"], np.uint64), BEGIN]
        self.tokens = unpack(row["tokens"], np.int32)
        self.sizes = unpack(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.r_[0, self.tokens[:-1]]
        before[self.starts] = len(self.words) - 1
        keys, at = np.unique(before.astype(np.int64) << 32 | self.tokens, return_inverse=True)
        self.at = at.astype(np.int32)
        self.history, self.word = (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)
        learn = np.repeat(unpack(row["learn"], np.uint8), self.sizes)
        self.counts = np.bincount(self.at, learn, len(keys)).astype(np.int64)
        self.histories, self.of = np.unique(self.history, return_inverse=True)
        self.history_part = (mix(self.words[self.histories]) % np.uint64(count)).astype(np.int64)
        self.part = self.history_part[self.of]
        self.word_part = (mix(self.words[:-1]) % np.uint64(count)).astype(np.int64)
        self.word_counts = _gathered(len(self.words) - 1, self.word_part, row["word_answers"], "counts", np.int64)


def _send_pairs(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        pairs = Pairs(row, count)
        for part in range(count):
            own = np.flatnonzero(pairs.part == part)
            if len(own):
                own_histories = pairs.words[pairs.histories[pairs.history_part == part]]
                sizes = np.unique(pairs.history[own], return_counts=True)[1]
                # 40 bits tell the words after one history apart.
                words = pairs.words[pairs.word[own]] >> np.uint64(24)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([row["run"]], pa.int64()), *(pa.array([pack(x)], pa.binary()) for x in (
                        own_histories, sizes, words, pairs.counts[own], pairs.word_counts[pairs.word[own]]))],
                    ["part", "run", "histories", "sizes", "words", "counts", "word_counts"])


def _count_pairs(factors: np.ndarray, total: int, table: pa.Table) -> pa.Table:
    """Totals per pair; per history its total, the share of it by count, and the
    probability of the words seen after it."""
    rows = table.to_pylist()
    histories = [unpack(r["histories"], np.uint64) for r in rows]
    sizes = [unpack(r["sizes"], np.int64) for r in rows]
    known, place = np.unique(np.concatenate(histories), return_inverse=True)
    owner = np.repeat(place, np.concatenate(sizes)).astype(np.uint64)
    words = np.concatenate([unpack(r["words"], np.uint64) for r in rows])
    _, first, pair = np.unique(mix(owner + np.uint64(1)) ^ mix(words), return_index=True, return_inverse=True)
    totals = np.bincount(pair, np.concatenate([unpack(r["counts"], np.int64) for r in rows])).astype(np.int64)
    single = np.concatenate([unpack(r["word_counts"], np.int64) for r in rows])[first]
    owner = owner[first].astype(np.int64)
    columns = [np.bincount(owner, np.where(np.minimum(totals, DISCOUNTED + 1) == r, totals, 0), len(known))
               for r in range(1, DISCOUNTED + 2)]
    columns.append(np.bincount(owner, np.where(totals > 0, discounted(single, factors) / max(total, 1), 0), len(known)))
    about = np.stack(columns, 1)
    pairs_at = np.cumsum([s.sum() for s in sizes])[:-1]
    histories_at = np.cumsum([len(h) for h in histories])[:-1]
    return pa.table({
        "part": pa.array([r["part"] for r in rows], pa.int32()), "run": pa.array([r["run"] for r in rows], pa.int64()),
        "counts": pa.array([pack(x) for x in np.split(totals[pair], pairs_at)], pa.binary()),
        "histories": pa.array([pack(x.ravel()) for x in np.split(about[place], histories_at)], pa.binary()),
        "profile": pa.array([count_profile(totals).tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})


def _score(count: int, words: tuple, pair_factors: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, total, distinct, unseen = words
    for row in _rows(batches):
        pairs = Pairs(row, count)
        counts = _gathered(len(pairs.word), pairs.part, row["pair_answers"], "counts", np.int64)
        about = np.zeros((len(pairs.histories), DISCOUNTED + 2))
        for answer in row["pair_answers"]:
            about[pairs.history_part == answer["part"]] = unpack(answer["histories"], np.float64).reshape(-1, DISCOUNTED + 2)
        # Katz: a seen pair has its discounted share, another one backs off to the word alone.
        alone = np.where(pairs.word_counts > 0, discounted(pairs.word_counts, factors) / max(total, 1), unseen)
        seen = about[:, :-1].sum(1)
        freed = (about[:, :-1] * (1 - pair_factors)).sum(1)
        added = (seen > 0) & (freed < LEAST_FREED)
        seen, freed = seen + added, freed + added
        freed /= np.maximum(seen, 1)
        backoff = np.where(seen > 0, freed / np.maximum(1 - about[:, -1], 1e-300), 1.0)
        chance = np.where(counts > 0, discounted(counts, pair_factors) / np.maximum(seen, 1)[pairs.of],
                          backoff[pairs.of] * alone[pairs.word])
        base = np.log10((pairs.word_counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(unpack(row["docs"], np.int64)), pa.array(pairs.sizes),
             pa.array(np.add.reduceat((pairs.word_counts > 0)[pairs.tokens].astype(np.int64), pairs.starts)),
             pa.array(np.add.reduceat(base[pairs.tokens], pairs.starts)),
             pa.array(np.add.reduceat(np.log10(chance)[pairs.at], pairs.starts))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _profile(answers: DataFrame) -> np.ndarray:
    """The sum of the parts' count profiles: one short row per part."""
    rows = answers.where("profile IS NOT NULL").select("profile").collect()
    return np.sum([r.profile for r in rows], axis=0)


def score_texts(docs: DataFrame, learn: str = "learn", run_tokens: int = RUN_TOKENS) -> DataFrame:
    """Log10 probability of each text under a model of the texts to learn from.

    ``docs`` needs ``doc_id`` (unique, not NULL), ``text`` and the boolean column named
    by ``learn`` (NULL: false); other columns are ignored. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (additively smoothed single words) and ``score``
    (Katz backoff; all unseen words together count as one). NULL, empty and blank texts
    consist of their end. Without training texts each token counts as unseen. An empty
    table gives an empty result.
    """
    parts = exchange_parts(docs.sparkSession)
    runs = staged(docs.select("doc_id", "text", F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
                  .mapInArrow(lambda batches: _tokenised(run_tokens, batches), _RUN), "runs")
    answer = "part int, run long, counts binary, histories binary, profile array<long>"
    sent = runs.select("run", "sizes", "learn", "words", "tokens").mapInArrow(
        lambda batches: _send_words(parts, batches), "part int, run long, a binary, b binary")
    words = staged(sent.groupBy("part").applyInArrow(_count_words, answer), "word-counts")
    profile = _profile(words)
    if not profile.ndim:
        return runs.selectExpr("run AS doc_id", "run AS n_tokens", "run AS n_known", "run AS train_tokens",
                               "double(run) AS base_score", "double(run) AS score")
    of_counts, distinct, total = profile[:-2], int(profile[-2]), int(profile[-1])
    factors = discounts(of_counts)
    # What single words lose goes to the unseen ones.
    counted = words.groupBy("run").agg(F.collect_list(F.struct("part", "counts")).alias("word_answers"))
    numbered = runs.join(counted, "run")
    columns = "part int, run long, histories binary, sizes binary, words binary, counts binary, word_counts binary"
    pairs = staged(numbered.mapInArrow(lambda batches: _send_pairs(parts, batches), columns)
                   .groupBy("part").applyInArrow(lambda table: _count_pairs(factors, total, table), answer), "pair-counts")
    pair_factors = discounts(_profile(pairs))
    lost = float((of_counts[:DISCOUNTED] * np.arange(1, DISCOUNTED + 1) * (1 - factors[:-1])).sum())
    larger = total - float((of_counts[:DISCOUNTED] * np.arange(1, DISCOUNTED + 1)).sum())
    unseen = (lost + larger * (1 - factors[-1])) / total if total else 1.0
    model = (factors, total, distinct, unseen)
    answers = pairs.groupBy("run").agg(F.collect_list(F.struct("part", "counts", "histories")).alias("pair_answers"))
    return numbered.join(answers, "run").mapInArrow(
        lambda batches: _score(parts, model, pair_factors, batches),
        "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each row of ``documents``, learning from nine tenths of them."""
    docs = documents(spark, folder).withColumn("learn", ~held_out(FOLDS))
    return score_texts(docs).select("doc_id", held_out(FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
