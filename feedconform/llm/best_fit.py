"""Pack documents into as few token sequences as possible, cutting only long ones.

Only the lengths of the pieces matter for packing, and there are at most as many
lengths as a sequence has tokens. So the whole corpus comes down to one small
histogram, whatever its size. Bin completion solves that histogram: it takes
the longest piece left, enumerates the fillings of the room beside it, and
prunes by the waste that must follow. The best-fit packing is the first
solution to beat. The answer says how often each filling occurs; every piece
then finds its place from its length and its number among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedconform.llm.packing import WordTokenizer, vocabulary_path
from feedconform.llm.staging import documents, staged
from feedconform.llm.words import slices

SEQUENCE = 2048
# Texts tokenized together: the more there are, the more words are looked up only once.
SLICE_BYTES = 16 << 20
END_ID = 0
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"

# Lengths of one sequence with how often each occurs in it, longest first.
Filling = tuple[tuple[int, int], ...]


def best_fit(counts: dict[int, int], room: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the
    least room. Sequences filled alike are handled together, so the work depends on
    the number of different lengths and not on that of pieces."""
    groups: dict[Filling, int] = {}
    by_room: dict[int, set[Filling]] = {}

    def add(filling: Filling, left: int, n: int) -> None:
        if n:
            groups[filling] = groups.get(filling, 0) + n
            by_room.setdefault(left, set()).add(filling)

    for size in sorted(counts, reverse=True):
        todo = counts[size]
        for left in sorted(r for r in by_room if r >= size):
            for filling in sorted(by_room[left]):
                if not todo:
                    break
                each = left // size
                n = groups.pop(filling)
                by_room[left].discard(filling)
                full = min(n, todo // each)
                add((*filling, (size, each)), left - each * size, full)
                todo -= full * each
                rest = todo if full < n else 0
                if rest:
                    add((*filling, (size, rest)), left - rest * size, 1)
                    todo = 0
                add(filling, left, n - full - bool(rest))
        each = room // size
        add(((size, each),), room - each * size, todo // each)
        if todo % each:
            add(((size, todo % each),), room - todo % each * size, 1)
    return sorted(groups.items(), reverse=True)


def fewest(counts: dict[int, int], room: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces of more than half a sequence lie apart. Going down from the longest, the
    room beside it can only take pieces that fit there. Where those are too few, the
    rest of that room is certain waste.
    """
    short = sorted(counts)
    waste, fitting, total, at = 0, 0, sum(s * n for s, n in counts.items()), 0
    for size in sorted((s for s in counts if 2 * s > room), reverse=True):
        while at < len(short) and short[at] <= room - size:
            fitting += short[at] * counts[short[at]]
            at += 1
        free = counts[size] * (room - size)
        waste += max(0, free - fitting)
        fitting = max(0, fitting - free)
    return -(-(total + waste) // room)


def fillings(counts: dict[int, int], room: int) -> Iterator[Filling | None]:
    """Fillings of ``room`` with available lengths, longest first, that no other
    one dominates: nothing left fits into the remaining room, and no piece, or pair
    of pieces, can make way for a single longer piece. Gives None for a dominated
    one, so that the caller can stop looking."""
    sizes = sorted(s for s, n in counts.items() if n and s <= room)

    def dominated(chosen: Filling, left: int) -> bool:
        used = dict(chosen)
        spare = [s for s in sizes if counts[s] > used.get(s, 0)]

        def available(low: int, high: int) -> bool:
            at = bisect_left(spare, low)
            return at < len(spare) and spare[at] <= high

        parts = [s for s, n in chosen for _ in range(min(n, 2))]
        return available(0, left) or any(available(s + 1, s + left) for s in used) or any(
            available(a + b, a + b + left) for i, a in enumerate(parts) for b in parts[i + 1:])

    def fill(below: int, left: int, chosen: Filling) -> Iterator[Filling | None]:
        at = bisect_right(sizes, left, hi=below) - 1
        if at < 0:
            yield None if dominated(chosen, left) else chosen
            return
        size = sizes[at]
        for n in range(min(counts[size], left // size), -1, -1):
            yield from fill(at, left - n * size, (*chosen, (size, n)) if n else chosen)

    return fill(len(sizes), room, ())


@dataclass
class Completion:
    """Branch and bound over the fillings around the longest piece left.

    A filling is used as often as the counts allow, or once. ``steps`` bounds the
    search beyond the first solution, counted in lengths looked at; it only decides
    how long better packings are looked for.
    """

    room: int
    steps: int = 30_000
    best: list[tuple[Filling, int]] = field(default_factory=list)
    least: int = 0
    floor: int = 0

    def solve(self, counts: dict[int, int]) -> list[tuple[Filling, int]]:
        self.best = best_fit(counts, self.room)
        self.least = sum(n for _, n in self.best)
        self.floor = fewest(counts, self.room)
        # Each open branch: the lengths left, what is still to try, and what was chosen.
        stack = [(counts, self._around_longest(counts), [], 0)] if counts else []
        while stack and self.least > self.floor and self.steps > 0:
            left, options, chosen, used = stack[-1]
            self.steps -= 1
            option = next(options, ())
            if option == ():
                stack.pop()
            if not option:
                continue
            filling, n = option
            rest = dict(left)
            for size, each in filling:
                rest[size] -= n * each
            rest = {s: c for s, c in rest.items() if c}
            self.steps -= len(rest)
            if used + n + fewest(rest, self.room) >= self.least:
                continue
            plan, finish = [*chosen, option], best_fit(rest, self.room)
            total = used + n + sum(c for _, c in finish)
            if total < self.least:
                self.best, self.least = plan + finish, total
            stack.append((rest, self._around_longest(rest), plan, used + n))
        return self.best

    def _around_longest(self, counts: dict[int, int]) -> Iterator[tuple[Filling, int] | None]:
        if not counts:
            return
        longest = max(counts)
        others = {s: n - (s == longest) for s, n in counts.items()}
        for beside in fillings(others, self.room - longest):
            if beside is None:
                yield None
                continue
            filling = self._with(longest, beside)
            most = min(counts[s] // n for s, n in filling)
            yield from [(filling, most), (filling, 1)][:most]

    @staticmethod
    def _with(size: int, filling: Filling) -> Filling:
        merged = dict(filling)
        merged[size] = merged.get(size, 0) + 1
        return tuple(sorted(merged.items(), reverse=True))


# Words that a worker process has met stay known to its next task.
_tokenizer = cache(WordTokenizer)


def _tokens(path: str, sequence: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut token ids into pieces; ``nth`` numbers the pieces of each length within a task."""
    tokenizer, part = _tokenizer(path), TaskContext.get().partitionId()
    seen = np.zeros(sequence + 1, np.int64)
    for rows in slices(batches, size=SLICE_BYTES):
        ids, offsets = tokenizer.encode(pc.fill_null(rows["text"], ""))
        ids = ids.astype("<u4")
        ids[offsets[1:] - 1] = END_ID
        sizes = np.diff(offsets)
        pieces = -(-sizes // sequence)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * sequence
        length = np.minimum(sizes[doc] - start, sequence)
        order = np.argsort(length, kind="stable")
        firsts = np.searchsorted(length[order], length[order])
        nth = np.empty(len(doc), np.int64)
        nth[order] = np.arange(len(doc)) - firsts + seen[length[order]]
        seen += np.bincount(length, minlength=sequence + 1)
        raw = pa.Array.from_buffers(pa.binary(), len(doc), [
            None, pa.py_buffer(np.r_[0, np.cumsum(length * 4)].astype(np.int32)), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), raw,
             pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)], [c.split()[0] for c in PIECES.split(", ")])


class Places:
    """Where the n-th piece of a length lies, looked up in the chosen fillings."""

    def __init__(self, plan: list[tuple[Filling, int]]) -> None:
        # Per length and filling: pieces of that length before it, the first sequence,
        # pieces in each sequence, and the offset of the first one.
        ranges, first_sequence, before = [], 0, {}
        for filling, n in plan:
            offset = 0
            for size, each in filling:
                ranges.append((size, before.get(size, 0), first_sequence, each, offset))
                before[size] = before.get(size, 0) + n * each
                offset += size * each
            first_sequence += n
        self.ranges = np.array(sorted(ranges), np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            a, b = np.searchsorted(self.ranges[:, 0], [size, size + 1])
            before, first, each, at = self.ranges[a:b, 1:].T
            hit = np.searchsorted(before, rank[rows], "right") - 1
            turn, slot = np.divmod(rank[rows] - before[hit], each[hit])
            sequence[rows], offset[rows] = first[hit] + turn, at[hit] + slot * size
        return sequence, offset

    def column(self, length: str, rank: str) -> Column:
        @F.pandas_udf("sequence_id long, offset long")
        def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
            found = self.find(size.to_numpy(), number.to_numpy())
            return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})
        return place(length, rank)


def pack_best_fit(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Place every document whole in a sequence of at most ``sequence`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``vocabulary``
    is the path of a tokenizer file on every machine. A document ends with id 0; NULL
    and empty texts consist of that id alone. Only a document longer than a sequence
    is cut: into full sequences and one shorter piece. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``
    (place in the sequence, without gaps from 0). Repeated rows, and rows without a
    ``doc_id``, are packed as documents of their own. Pieces of one length are
    interchangeable; they are taken in the order of the input's partitions. An empty
    table gives an empty result.
    """
    pieces = staged(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokens(vocabulary, sequence, batches), PIECES), "best-fit-pieces")
    numbers = staged(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "best-fit-lengths")
    # At most one row for each possible length.
    lengths = {r.length: r.n for r in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(Completion(sequence).solve(lengths))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = numbers.select("part", "length", earlier.alias("before"))
    return pieces.join(before, ["part", "length"]) \
        .withColumn("place", places.column("length", F.col("before") + F.col("nth"))) \
        .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "place.*")


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table; ids are given as a checksum per piece."""
    return pack_best_fit(documents(spark, folder), vocabulary_path()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
