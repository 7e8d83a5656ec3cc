"""Words and shingles of text batches, as numpy arrays.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return. Letters A-Z are lower-cased; other
letters stay as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about ``size``
    bytes; a longer text gets a slice to itself."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Word offsets per text and all words in order; NULL and blank texts have none."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    filled = pc.if_else(pc.equal(pc.binary_length(trimmed), 0), pa.scalar(None, trimmed.type), trimmed)
    lists = pc.ascii_split_whitespace(filled)
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.r_[0, np.cumsum(counts.astype(np.int64))], lists.flatten()


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task; equal words are hashed once."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + n]) * _MIX
        out ^= out >> np.uint64(32)
    return out


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    offsets, words = split_words(texts)
    hashes = hash_words(words)
    windows = window_hashes(hashes, width)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            found = np.sort(windows[start:end - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            sets.append(window_hashes(hashes[start:end], int(end - start)) if end > start else windows[:0])
    return sets
