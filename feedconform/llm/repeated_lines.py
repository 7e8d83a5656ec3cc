"""Drop lines that an earlier document already holds.

The lines seen so far are kept as sorted runs of line keys, in levels. A new
batch of documents is anti-joined with the runs, so that only lines new to the
corpus remain, and adds those as a run of its own. When a level holds enough
runs, they are merged into one run of the next level, so the number of runs
grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from feedconform.llm.staging import documents, staged

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_KEY = 10
BATCHES = 4
FAN_IN = 3


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


class LineRuns:
    """Sorted runs of the line keys seen so far; each key lies in one run."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key (``k1``, ``k2``) is in no run."""
        return reduce(lambda rest, run: rest.join(run, ["k1", "k2"], "left_anti"),
                      [run for level in self.levels for run in level], lines)

    def add(self, keys: DataFrame) -> None:
        """Add distinct unseen keys as a run; merge the levels that are full."""
        run = staged(keys.repartition("k1", "k2").sortWithinPartitions("k1", "k2"), "run")
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_IN:
                break
            merged = reduce(DataFrame.union, self.levels[level])
            run = staged(merged.repartition("k1", "k2").sortWithinPartitions("k1", "k2"), "run")
            self.levels[level] = []


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(batch["text"].to_pylist(), batch["drop"].to_pylist()):
            lines = (text or "").split("\n")
            gone = set(drop or ())
            kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text or "")
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64()), batch["carried"]],
            ["doc_id", "kept_text", "n_lines", "n_dropped", "carried"])


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every line that a document with a smaller ``doc_id`` also holds.

    ``docs`` needs ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. Lines are compared by ``line_key``; keys of under 10 characters are
    never dropped, and a line repeated within the first document that holds it
    stays there. Returns ``doc_id``, ``kept_text``, ``n_lines`` (before dropping)
    and ``n_dropped``. NULL and empty texts are one empty line. An empty table
    gives an empty result. The documents go through in ``batches`` ranges of
    ``doc_id``, in order. Columns named in ``carry`` come back in the struct ``carried``,
    which saves a join.
    """
    line = F.col("line")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")) \
        .select("doc_id", "line_no", line_key(line).alias("key")).where(F.char_length("key") >= LEAST_KEY) \
        .select("doc_id", "line_no", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit("line"), "key").alias("k2"))
    lines = staged(lines, "lines")
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.approxQuantile("doc_id", shares, 0.01) if shares else []
    edges = [None, *(int(b) for b in bounds), None]
    runs, first = LineRuns(), []
    for low, high in zip(edges[:-1], edges[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        new = staged(runs.unseen(batch.groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"))), "new-lines")
        runs.add(new.select("k1", "k2"))
        first.append(new)
    owners = reduce(DataFrame.union, first)
    again = lines.groupBy("k1", "k2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
        .where("low < high").select("k1", "k2")
    shared = owners.join(again, ["k1", "k2"], "left_semi")
    drops = lines.join(shared, ["k1", "k2"]).where("doc_id > first_id") \
        .groupBy("doc_id").agg(F.collect_list("line_no").alias("drop"))
    carried = F.struct(F.col("doc_id"), *(F.col(c) for c in carry)).alias("carried")
    texts = docs.select("doc_id", "text", carried)
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("kept_text", T.StringType()),
        T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), texts.schema["carried"]])
    return texts.join(drops, "doc_id", "left").select("doc_id", "text", "drop", "carried") \
        .mapInArrow(_without_lines, schema)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: its lines, the dropped ones and a digest of the rest."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


# The same report, stated over the documents table.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
