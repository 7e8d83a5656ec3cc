"""Quality rules: repetition within a document and boilerplate across a host.

A line is boilerplate of its host when many documents of that host hold it in
different surroundings: the nearest lines outside its whole run of frequent lines,
so that headers of several lines count too. Copies of one page have the same
surroundings, so copying alone makes no line boilerplate. Boilerplate is removed
from the documents that are kept. A document that keeps too little once
its boilerplate is removed is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.staging import documents, staged
from feedconform.llm.words import hash_words, mix, slices, split_words, window_hashes

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A line in more documents of a host than this is boilerplate there, if at least
# half as many different pairs of lines surround its run of such lines.
MOST_HOST_DOCUMENTS = 20
CONTEXT_SHARE = 0.5
# A document is depleted when boilerplate makes up more than this share of its words.
MOST_BOILERPLATE = 0.8
SYMBOLS = "[#*$%&|<>]"

_MEASURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, lines array<struct<line:long,words:long>>")


_PLACES = "doc_id long, host string, line long, context long, words long"


def _line_keys(lines: pa.Array) -> np.ndarray:
    """Hashes that are equal for lines that differ only in case or outer blanks."""
    return hash_words(pc.ascii_lower(pc.ascii_trim_whitespace(lines)))


def _repeat_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a three-word window found twice or more in it."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    windows = window_hashes(hashes, 3)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end - start < 4:
            continue
        own = windows[start:end - 2]
        order = np.argsort(own, kind="stable")
        ranked = own[order]
        same = ranked[1:] == ranked[:-1]
        if same.any():
            repeated = np.zeros(end - start, bool)
            at = np.concatenate([order[1:][same], order[:-1][same]])
            for shift in range(3):
                repeated[at + shift] = True
            counts[i] = repeated.sum()
    return counts


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = pc.fill_null(part["text"], "")
        offsets, words = split_words(texts, lower=False)
        word_hashes = hash_words(words)
        chars = np.r_[0, np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))]
        lists = pc.split_pattern(texts, "\n")
        line_at = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))]
        lines = lists.flatten()
        words_at, _ = split_words(lines)
        line_words = np.diff(words_at)
        exact = hash_words(lines)
        normal = _line_keys(lines)
        repeated_lines, packed = [], []
        for start, end in zip(line_at[:-1], line_at[1:]):
            own = exact[start:end][line_words[start:end] > 0]
            repeated_lines.append(len(own) - len(np.unique(own)))
            full = np.flatnonzero(line_words[start:end]) + start
            packed.append((normal[full], line_words[full]))
        sizes = np.r_[0, np.cumsum([len(x[0]) for x in packed])]
        columns = [np.concatenate([x[i] for x in packed]) for i in range(2)]
        items = pa.StructArray.from_arrays(
            [pa.array(columns[0].astype(np.uint64).view(np.int64)), pa.array(columns[1].astype(np.int64))], ["line", "words"])
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], part["host"], pa.array(np.diff(offsets)), pa.array(np.diff(chars[offsets])),
             pc.cast(pc.count_substring_regex(texts, SYMBOLS), pa.int64()), pa.array(repeated_lines, pa.int64()),
             pa.array(_repeat_words(word_hashes, offsets)), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), items)],
            ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and frequent line, with the lines around the run that it first lies in."""
    for batch in batches:
        found = []
        for i, (lines, frequent) in enumerate(zip(batch["lines"], batch["frequent"])):
            items = lines.values
            keys = items.field("line").to_numpy().view(np.uint64)
            words = items.field("words").to_numpy()
            shared = np.isin(keys, frequent.values.to_numpy().view(np.uint64))
            at = np.arange(1, len(keys) + 1)
            around = np.r_[np.uint64(1), keys, np.uint64(2)]
            before = np.maximum.accumulate(np.where(shared, 0, at))
            after = np.minimum.accumulate(np.where(shared, len(keys) + 1, at)[::-1])[::-1]
            context = mix(around[before]) ^ (around[after] * np.uint64(3))
            own, first, inverse = np.unique(keys[shared], return_index=True, return_inverse=True)
            found.append((np.full(len(own), i), own.view(np.int64), context[shared][first].view(np.int64),
                          np.bincount(inverse, words[shared], len(own)).astype(np.int64)))
        if found:
            rows, *columns = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), batch["host"].take(pa.array(rows)), *map(pa.array, columns)],
                ["doc_id", "host", "line", "context", "words"])


def judge_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure each document and decide whether it is worth keeping.

    ``docs`` needs ``doc_id`` (unique, not NULL), ``text`` and the column named by
    ``host``; other columns are ignored, and documents with a NULL host form one
    host. Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``boilerplate_words``, ``base_failed``
    (under 50 words, or over half of them in repeated three-word windows), ``kept``
    (neither failed nor depleted) and ``boilerplate`` (keys of its boilerplate lines,
    or NULL). NULL, empty and blank texts have no
    words and fail. An empty table gives an empty result.
    """
    measured = staged(docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
                      .mapInArrow(_measure, _MEASURES), "measures")
    # One row per document and line, so counting rows counts documents.
    lines = measured.select("doc_id", "host", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > MOST_HOST_DOCUMENTS).drop("n")
    shared = lines.join(frequent, ["host", "line"]).groupBy("doc_id").agg(F.collect_list("line").alias("frequent"))
    places = staged(measured.select("doc_id", "host", "lines").join(shared, "doc_id")
                    .mapInArrow(_surroundings, _PLACES), "frequent-lines")
    contexts = places.groupBy("host", "line", "context").agg(F.count("*").alias("n"))
    common = contexts.groupBy("host", "line").agg(F.sum("n").alias("n_docs"), F.count("*").alias("n_contexts")) \
        .where(F.col("n_contexts") >= CONTEXT_SHARE * F.col("n_docs")).select("host", "line")
    removed = places.join(common, ["host", "line"]).groupBy("doc_id").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.col("boilerplate_words") > MOST_BOILERPLATE * F.col("n_words")
    return measured.drop("lines", "host").join(removed, "doc_id", "left") \
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0))) \
        .withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~depleted)


def _without_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = part["text"].to_pylist()
        for i, keys in enumerate(part["boilerplate"]):
            if keys.is_valid:
                lines = texts[i].split("\n")
                stay = ~np.isin(_line_keys(pa.array(lines)), keys.values.to_numpy().view(np.uint64))
                texts[i] = "\n".join(line for line, s in zip(lines, stay) if s)
        names = [x for x in part.schema.names if x != "boilerplate"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, part["text"].type) if x == "text" else part[x] for x in names], names)


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents worth keeping (see ``judge_quality``), with all their columns;
    ``text`` comes without the boilerplate lines of the host."""
    kept = judge_quality(docs, host).where("kept").select("doc_id", "boilerplate")
    return docs.join(kept, "doc_id").select(*docs.columns, kept["boilerplate"]) \
        .mapInArrow(_without_boilerplate, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for each row of the ``documents`` table."""
    return judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words")
