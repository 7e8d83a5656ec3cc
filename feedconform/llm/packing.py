"""Pack documents into fixed-length token sequences along a space-filling curve.

Each document's tokens are projected to three dimensions; its place on a
Hilbert curve through that space orders the documents, so that texts with
similar tokens lie close together. The ordered token stream is cut every 4096
tokens: only the last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedconform.llm.staging import documents, staged
from feedconform.llm.words import slices, split_words

SEQUENCE = 4096
END_ID = 2
VOCABULARY_FILE = "word_bpe_49k.json"
DIMENSIONS, BITS = 3, 16
MOST_CACHED = 1_000_000


class WordTokenizer:
    """Token ids of single words, remembered within a worker process.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}
        rng = np.random.default_rng(7)
        self.directions = rng.standard_normal((DIMENSIONS, self.tokenizer.get_vocab_size())).astype(np.float32)

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A closing comma or full stop after a letter is a token run of its own."""
        if word[-1] in ",." and len(word) > 1 and word[-2].isalpha() and word[-2] < "ɐ":
            return word[:-1], word[-1]
        return word, ""

    def ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        known, split = self.known, [self.parts(w) for w in words]
        missing = list({p for pair in split for p in pair if p and p not in known})
        for word, coded in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)):
            known[word] = np.array(coded.ids, self.dtype).tobytes()
        return [known[a] + known[b] if b else known[a] for a, b in split]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and the offsets of the texts."""
        # Special tokens are recognised as written, so texts with one keep their case.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        offsets, words = split_words(texts, lower=not special)
        coded = words.dictionary_encode()
        pieces = [*self.ids(coded.dictionary.to_pylist()), np.array([END_ID], self.dtype).tobytes()]
        pool = np.frombuffer(b"".join(pieces), self.dtype)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype().itemsize
        codes = np.insert(coded.indices.to_numpy(zero_copy_only=False), offsets[1:], len(pieces) - 1)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        starts = (np.cumsum(sizes) - sizes)[codes]
        ids = pool[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])]
        return ids, np.r_[0, ends[offsets[1:] + np.arange(len(offsets) - 1)]]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points, one row per dimension."""
    x = points.astype(np.int64).copy()
    n = len(x)
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(n):
            high = (x[i] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        flip ^= np.where((x[n - 1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def _encode(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(path), zstandard.ZstdCompressor(1)
    for part in slices(batches):
        ids, offsets = tokenizer.encode(pc.fill_null(part["text"], ""))
        sizes = np.diff(offsets)
        means = np.stack([np.add.reduceat(line[ids], offsets[:-1]) for line in tokenizer.directions]) / sizes
        places = (1 / (1 + np.exp(-4 * means.astype(np.float64))) * ((1 << BITS) - 1)).astype(np.int64)
        packed = [packer.compress(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(sizes), pa.array(hilbert_keys(places)), pa.array(packed, pa.binary())],
            ["doc_id", "doc_tokens", "curve", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdDecompressor()
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            out: list[tuple] = []
            for doc_id, size, at, packed in zip(*(rows[c].to_pylist() for c in ("doc_id", "doc_tokens", "at", "packed"))):
                raw = packer.decompress(packed)
                ids = np.frombuffer(raw, np.uint16 if len(raw) == 2 * size else np.uint32).astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, SEQUENCE)
                    length = min(SEQUENCE - offset, size - start)
                    out.append((doc_id, start, length, size, sequence, offset, ids[start:start + length].tobytes()))
                    start += length
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place every token of every document in a sequence of 4096 tokens.

    ``docs`` needs ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. ``vocabulary`` is the path of a tokenizer file on every machine.
    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit). A document ends with
    id 2; NULL and empty texts consist of that id alone. Sequences have no gaps and
    all but the last are full. An empty table gives an empty result.
    """
    coded = staged(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(vocabulary, batches),
        "doc_id long, doc_tokens long, curve long, packed binary"), "token-ids")
    ranges = staged(coded.select("doc_id", "doc_tokens", "curve").repartitionByRange("curve", "doc_id")
                    .withColumn("part", F.spark_partition_id()), "curve")
    # One row per range: the tokens in the ranges before it.
    before = ranges.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")) \
        .select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    within = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy("curve", "doc_id")) - F.col("doc_tokens")
    places = ranges.withColumn("within", within).join(F.broadcast(before), "part") \
        .select("doc_id", (F.col("before") + F.col("within")).alias("at"))
    return coded.join(places, "doc_id").select("doc_id", "doc_tokens", "at", "packed").mapInArrow(
        _cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table; ids are given as a checksum per piece."""
    return pack_documents(documents(spark, folder), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
