"""Remove passages that repeat an earlier one, byte for byte, with suffix arrays.

A passage of 100 bytes is judged at its anchor: of the 24-byte strings in it, the
one with the smallest hash. Equal passages have equal anchors, so only the suffixes
that start at anchors are sorted, about one in 40 of all.

Each task sorts the suffixes of its documents into runs, with the text to the left
of the anchor behind the text to its right. Runs are dealt out by anchor and sent
front-coded: each suffix without the prefix it shares with the one before. A loser
tree merges the runs of a part. It keeps for each suffix the length of the prefix
shared with the last one put out and never compares that prefix again. The merged
order and its shared prefixes then tell which passages have occurred before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.staging import documents, exchange_parts, staged
from feedconform.llm.words import mix, slices

LENGTH = 100
CORE = 24
LEFT = LENGTH - CORE
WIDTH = LENGTH + LEFT
# Anchors that a task gathers before it sends a run: about 10 MB of text.
RUN_ANCHORS = 250_000
ROW = np.dtype([("doc", "<i8"), ("at", "<i4"), ("near", "u1"), ("far", "u1")])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def core_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every 24-byte string."""
    hashes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    eight = hashes
    for span in (1, 2, 4, 8):
        hashes = (hashes[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        if span == 4:
            eight = hashes
    return mix(hashes[:len(data) - CORE + 1] * np.uint64(3) ^ eight[16:])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from minima to both sides of block borders."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def anchored(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all passages: a ``ROW`` and the surrounding text of each.

    ``near`` and ``far`` say how far before the anchor its passages begin. The text
    is what these passages cover: right of the anchor, then left of it, backwards.
    """
    if len(data) < LENGTH:
        return np.zeros(0, ROW), np.zeros((0, WIDTH), np.uint8)
    place = np.uint64((1 << 27) - 1)
    values = core_hashes(data) & ~place | np.arange(len(data) - CORE + 1, dtype=np.uint64)
    anchors = (smallest_ahead(values, LEFT + 1) & place).astype(np.int64)
    inside = np.zeros(len(anchors), bool)
    owner = np.zeros(len(anchors), np.int64)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        inside[start:max(start, end - LENGTH + 1)] = True
        owner[start:end] = i
    anchors[~inside] = -1
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], len(anchors)] - 1
    real = anchors[first] >= 0
    first, last = first[real], last[real]
    at, docs = anchors[first], owner[first]
    rows = np.zeros(len(at), ROW)
    rows["doc"], rows["at"] = doc_ids[docs], at - offsets[docs]
    rows["near"], rows["far"] = at - last, at - first
    steps = np.r_[0:LENGTH, -1:-LEFT - 1:-1]
    around = at[:, None] + steps
    text = data[np.clip(around, 0, len(data) - 1)]
    text[(around < first[:, None]) | (around >= last[:, None] + LENGTH)] = 0
    return rows, text


def suffix_order(text: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(text).view(">u8").astype(np.uint64)
    order = np.lexsort(words[:, CORE // 8 - 1::-1].T)
    head = words[order, :CORE // 8]
    same = (head[1:] == head[:-1]).all(1)
    tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
    if len(tied):
        order[tied] = order[tied][np.lexsort(words[order[tied]][:, ::-1].T)]
    return order


def shared_prefixes(text: np.ndarray) -> np.ndarray:
    """The length of the prefix that each row shares with the row before it."""
    shared = np.zeros(len(text), np.uint8)
    if len(text) > 1:
        differs = text[1:] != text[:-1]
        shared[1:] = np.where(differs.any(1), differs.argmax(1), WIDTH)
    return shared


def pack_run(rows: np.ndarray, text: np.ndarray) -> bytes:
    """Front-code a sorted run."""
    shared = shared_prefixes(text)
    rest = text[np.arange(WIDTH) >= shared[:, None]]
    # Each column by itself, as like values compress well together.
    return zstandard.ZstdCompressor(3).compress(b"".join(
        [np.int64(len(rows)).tobytes(), *(np.ascontiguousarray(rows[c]).tobytes() for c in ROW.names),
         shared.tobytes(), rest.tobytes()]))


def unpack_run(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    count, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
    rows = np.zeros(count, ROW)
    for name in ROW.names:
        rows[name] = np.frombuffer(raw, ROW[name], count, at)
        at += count * ROW[name].itemsize
    shared = np.frombuffer(raw, np.uint8, count, at)
    own = np.arange(WIDTH) >= shared[:, None]
    text = np.zeros((count, WIDTH), np.uint8)
    text[own] = np.frombuffer(raw, np.uint8, offset=at + count)
    # A byte that a row doesn't carry comes from the last row above that does.
    source = np.maximum.accumulate(np.where(own, np.arange(count)[:, None], 0), 0)
    return rows, np.take_along_axis(text, source, 0)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs, each with its shared prefixes, by a loser tree.

    Returns (run, place in it) in order, and the prefix each shares with the one before.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads = [0] * size
    # Per player: the prefix shared with the last suffix put out, -1 when its run is over.
    known = [0 if i < len(runs) and runs[i][0] else -1 for i in range(size)]
    current = [runs[i][0][0] if known[i] == 0 else b"" for i in range(size)]
    losers = [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser): more shared with the last winner means smaller."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y, k = current[a], current[b], known[a]
        while k < WIDTH and x[k:k + 16] == y[k:k + 16]:
            k += 16
        while k < WIDTH and x[k] == y[k]:
            k += 1
        if k >= WIDTH:
            known[b] = WIDTH
            return a, b
        if x[k] < y[k]:
            known[b] = k
            return a, b
        known[a] = k
        return b, a

    def first_winner(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(first_winner(2 * node), first_winner(2 * node + 1))
        return winner

    winner, order, shared = first_winner(1), [], []
    while known[winner] >= 0:
        texts, prefixes = runs[winner]
        at = heads[winner]
        order.append((winner, at))
        shared.append(known[winner])
        heads[winner] = at = at + 1
        if at < len(texts):
            current[winner], known[winner] = texts[at], prefixes[at]
        else:
            known[winner] = -1
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return order, shared


def seen_before(rows: np.ndarray, text: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For merged suffixes, which of their passages (by distance before the anchor) began earlier too."""
    marks = np.zeros((len(rows), LEFT + 1), bool)
    by_place = np.lexsort((rows["at"], rows["doc"]))
    near, far = rows["near"][by_place], rows["far"][by_place]
    left = np.zeros(len(rows), np.uint64)
    for before in range(LEFT + 1):
        if before:
            left = mix(left * np.uint64(257) + text[by_place, LENGTH + before - 1] + np.uint64(1))
        right = np.cumsum(shared < LENGTH - before).astype(np.uint64)[by_place]
        valid = np.flatnonzero((near <= before) & (before <= far))
        _, first = np.unique(mix(right[valid] ^ left[valid]), return_index=True)
        again = np.ones(len(valid), bool)
        again[first] = False
        marks[by_place[valid[again]], before] = True
    return marks


def covered(rows: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> pa.RecordBatch:
    """The bytes covered by the given passages of each anchor."""
    begin = rows["at"] - farthest.astype(np.int32)
    end = rows["at"] - nearest.astype(np.int32) + np.int32(LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (rows["doc"], begin, end)],
                                      ["doc_id", "begin", "end"])


def _runs(parts: int, run_anchors: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs by part. Of suffixes with the same surroundings only the first is
    sent; the others are decided here and travel as places without text."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def send() -> pa.RecordBatch:
        rows, text = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
        held.clear()
        order = suffix_order(text)
        rows, text = rows[order], text[order]
        extent = rows["near"].astype(np.int64) << 8 | rows["far"]
        same = np.r_[False, (shared_prefixes(text)[1:] == WIDTH)]
        group = np.cumsum(~same) << 16 | extent
        ranked = np.lexsort((rows["at"], rows["doc"], group))
        decided = np.zeros(len(rows), bool)
        decided[ranked[1:]] = group[ranked[1:]] == group[ranked[:-1]]
        places = zstandard.ZstdCompressor(3).compress(rows[decided].tobytes())
        rows, text = rows[~decided], text[~decided]
        cores = np.ascontiguousarray(text[:, :CORE]).view(np.uint64)
        part = (mix(mix(mix(cores[:, 0]) ^ cores[:, 1]) ^ cores[:, 2]) % np.uint64(parts)).astype(np.int64)
        dealt = [np.flatnonzero(part == i) for i in range(parts)]
        runs = [(i, pack_run(rows[d], text[d])) for i, d in enumerate(dealt) if len(d)]
        runs.append((int(rows["doc"][0] % parts) if len(rows) else 0, None))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in runs], pa.int32()), pa.array([r[1] for r in runs], pa.binary()),
             pa.array([None] * (len(runs) - 1) + [places], pa.binary())], ["part", "run", "places"])

    for batch in slices(batches, size=1 << 20):
        data, offsets = _bytes_of(pc.fill_null(batch["text"], ""))
        found = anchored(data, offsets, batch["doc_id"].to_numpy())
        if len(found[0]):
            held.append(found)
        if sum(len(h[0]) for h in held) >= run_anchors:
            yield send()
    if held:
        yield send()


def _merge_part(table: pa.Table) -> pa.Table:
    """Merge the runs of one part and tell which bytes repeat."""
    out = []
    for places in table["places"].drop_null():
        rows = np.frombuffer(zstandard.ZstdDecompressor().decompress(places.as_py()), ROW)
        out.append(covered(rows, rows["near"], rows["far"]))
    runs = [unpack_run(run.as_py()) for run in table["run"].drop_null()]
    if runs:
        cores = [np.ascontiguousarray(text[:, :CORE]).view(np.uint64) for _, text in runs]
        keys = [mix(mix(mix(c[:, 0]) ^ c[:, 1]) ^ c[:, 2]) for c in cores]
        ranked = np.sort(np.concatenate(keys))
        twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        # An anchor that occurs once can't repeat anything.
        runs = [(rows[keep], text[keep]) for (rows, text), keep in zip(runs, (np.isin(k, twice) for k in keys))]
        order, shared = merge_runs([([x.tobytes() for x in text], shared_prefixes(text).tolist()) for _, text in runs])
        if order:
            starts = np.cumsum([0] + [len(r[0]) for r in runs])
            at = np.array([starts[run] + place for run, place in order])
            rows, text = np.concatenate([r[0] for r in runs])[at], np.concatenate([r[1] for r in runs])[at]
            marks = np.pad(seen_before(rows, text, np.array(shared)), ((0, 0), (1, 1))).astype(np.int8)
            edges = np.diff(marks, axis=1)
            (row, nearest), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            out.append(covered(rows[row], nearest, beyond - 1))
    empty = covered(np.zeros(0, ROW), np.zeros(0, int), np.zeros(0, int))
    return pa.Table.from_batches(out or [empty])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, begins, ends in zip(*(batch[c].to_pylist() for c in ("text", "begins", "ends"))):
            raw = (text or "").encode()
            change = np.zeros(len(raw) + 1, np.int64)
            if begins:
                np.add.at(change, begins, 1)
                np.add.at(change, ends, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
            sizes.append(len(raw))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, run_anchors: int = RUN_ANCHORS) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same
    one. ``docs`` needs ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. Texts are taken as UTF-8 bytes, NULL as empty. Returns ``doc_id``, ``kept``
    (the remaining bytes; a cut may split a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs). Texts under 100 bytes stay whole. An empty table gives an
    empty result. ``run_anchors`` sets how much a task sorts at once.
    """
    docs, parts = docs.select("doc_id", "text"), exchange_parts(docs.sparkSession)
    runs = docs.mapInArrow(lambda batches: _runs(parts, run_anchors, batches), "part int, run binary, places binary")
    spans = staged(runs.groupBy("part").applyInArrow(
        _merge_part, "doc_id long, begin int, end int"), "passages")
    spans = spans.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "begins", "ends").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Removed bytes per row of ``documents`` and a digest of the rest."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
