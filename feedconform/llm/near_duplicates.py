"""Near-duplicate documents by min-max hashing of word shingles.

Each shingle is hashed once per permutation and both the smallest and the
largest value are kept, so 64 permutations give a signature of 128 values, each
equal between two texts with a probability equal to their Jaccard similarity.
32 bands of four values find a pair at the 0.75 threshold with a probability of
1 - 5e-6. Every link is confirmed on the full shingle sets.

Copies with equal shingle sets form one class and are handled once. Every set is
first compared with the smallest one of its buckets, which joins most groups. Then
each bucket that still holds several groups is searched where it lies: sketches of the
signatures tell which members of different groups may be similar. A task gets the sets
of these, compares them, closest first, and puts out only the links it finds. Members that a
link has just joined are not compared any more. So the output grows with the members
of a bucket and not with their pairs. A large bucket is cut into portions, and each
task gets two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.components import connected_components
from feedconform.llm.staging import documents, staged
from feedconform.llm.words import mix, shingle_sets, slices

WIDTH = 5
PERCENT = 75
BANDS = 32
# Bands that bring most groups together before all bands are looked up.
FIRST_BANDS = 8
# A task compares two portions of a bucket, each of about this size. Besides its shingles,
# a member counts with a fixed size.
PORTION_BYTES = 32 << 20
MEMBER_BYTES = 4096
# Equal bytes of two sketches, of 128, below which their texts are not compared. Texts at
# the threshold share 96 on average; 72 lies five standard deviations below.
LEAST_EQUAL = 72
# Two permutations (two minima, two maxima) make one band of four values.
MULTIPLIERS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One bucket key per set and band, and one byte of each value of the signature;
    the sets must not be empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    keys = np.empty((len(sets), BANDS), np.uint64)
    sketches = np.empty((len(sets), 4 * BANDS), np.uint8)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for i in (2 * band, 2 * band + 1):
            permuted = hashes * MULTIPLIERS[i]
            for place, extreme in ((2 * i, np.minimum), (2 * i + 1, np.maximum)):
                values = extreme.reduceat(permuted, starts)
                key = mix(key ^ values)
                sketches[:, place] = (values >> np.uint64(32)).astype(np.uint8)
        keys[:, band] = key
    return keys, sketches


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = shingle_sets(part["text"])
        filled = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        digests: list = [None] * len(sets)
        sketches: list = [None] * len(sets)
        if filled:
            for i, keys, sketch in zip(filled, *band_keys([sets[i] for i in filled])):
                bands[i] = keys.view(np.int64)
                sketches[i] = sketch.tobytes()
                digests[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())],
            ["id", "shingles"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block; they follow each other."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept else rows
        blocks = rows["block"].to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(blocks)) + 1] if len(blocks) else np.zeros(1, np.int64)
        # The last block may go on in the next batch.
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield rows.slice(start, end - start)
        kept = rows.slice(cuts[-1])
    if kept:
        yield kept


def _close(rows: pa.Table, group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a block with those of other groups whose sketches are close, closest first.
    ``group`` may change between two members."""
    ids, sizes, portion = (rows[c].to_numpy() for c in ("id", "size", "portion"))
    bands = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, 4 * BANDS)
    band = int(np.argmax(bands[0] == rows["bucket"][0].as_py()))
    # Members of the largest group are only compared with those outside it.
    largest = group == np.bincount(group).argmax()
    across = portion.min() != portion.max()
    for i in np.flatnonzero(~largest):
        wanted = (group != group[i]) & (largest | (np.arange(len(ids)) > i))
        wanted &= 100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])
        if across:
            wanted &= portion != portion[i]
        others = np.flatnonzero(wanted)
        equal = np.count_nonzero(sketches[others] == sketches[i], axis=1)
        # Two sets that share several buckets are compared in the first one.
        held = (equal >= LEAST_EQUAL) & ((bands[others] == bands[i]).argmax(axis=1) == band)
        yield i, others[held][np.argsort(-equal[held], kind="stable")]


def _groups(rows: pa.Table) -> np.ndarray:
    return np.unique(rows["component"].to_numpy(), return_inverse=True)[1]


def _with_close_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block that have to be compared with another one there."""
    for rows in _blocks(batches):
        close = np.zeros(len(rows), bool)
        for i, others in _close(rows, _groups(rows)):
            close[others] = True
            close[i] |= len(others) > 0
        yield from rows.select(["block", "bucket", "id", "component", "portion"]).filter(pa.array(close)).to_batches()


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a block that join its groups."""
    for rows in _blocks(batches):
        ids, group, found = rows["id"].to_numpy(), _groups(rows), []
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows["shingles"]]
        for i, others in _close(rows, group):
            for j in others:
                if group[j] != group[i] and _similar(sets[i], sets[j]):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "other"])


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= PERCENT * (len(both) - common)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = [_similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair))
                   for pair in zip(batch["own"], batch["theirs"])]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["other"]], ["id", "other"]).filter(pa.array(similar, pa.bool_()))


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the texts that ``ids`` names."""
    return staged(texts.join(ids.distinct(), F.col("doc_id") == F.col("id"), "left_semi")
                  .mapInArrow(_sets, "id long, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``id``, ``other``) that are similar by their full shingle sets."""
    sets = _sets_of(pairs.select("id").union(pairs.select("other")), texts)
    return staged(pairs.join(sets.withColumnRenamed("shingles", "own"), "id")
                  .join(sets.selectExpr("id AS other", "shingles AS theirs"), "other")
                  .select("id", "other", "own", "theirs").mapInArrow(_confirm, "id long, other long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are similar, directly or through others.

    ``docs`` needs ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (smallest doc_id of its group) and ``kept`` (true
    for that document). Texts of fewer than five words are compared as whole word
    sequences. NULL, empty and blank texts have no shingles, are linked with
    nothing and are kept. An empty table gives an empty result.
    """
    marks = staged(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"), "signatures")
    classes = marks.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = staged(marks.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")

    bands = marks.join(members.where("doc_id = class_id AND n_shingles > 0").select("doc_id"), "doc_id", "left_semi") \
        .selectExpr("doc_id AS id", "n_shingles AS size", "sketch", "bands AS buckets")
    labels = _merge(bands, docs.select("doc_id", "text"))
    labelled = members.join(labels.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
    return labelled.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _mixed(bands: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the buckets that hold two components or more: ``bucket``, ``member``
    (size and id), ``component`` and ``bytes``, what the members take up together."""
    placed = bands.select("id", "buckets").join(labels, "id") \
        .select(F.explode("buckets").alias("bucket"), F.struct("size", "id").alias("member"), "component")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.sum(F.col("member.size") * 8 + MEMBER_BYTES).alias("bytes")).where("low < high")
    return staged(placed.join(mixed.select("bucket", "bytes"), "bucket"), "buckets")


def _with_smallest(held: DataFrame) -> DataFrame:
    """Each member with the smallest set of all its buckets."""
    first = held.groupBy("bucket").agg(F.min("member").alias("first"))
    return staged(held.join(first, "bucket").where("member > first").groupBy("member.id").agg(F.min("first").alias("first"))
                  .selectExpr("id", "first.id AS other"), "pairs")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after merging the components that links connect."""
    names = labels.select("id", F.col("component").alias("a"))
    edges = links.join(names, "id").join(names.toDF("other", "b"), "other").select("a", "b")
    merged = connected_components(edges).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return staged(labels.join(merged, "component", "left")
                  .select("id", "size", F.coalesce("into", "component").alias("component")), "components")


def _merge(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Component of every class: columns ``id``, ``size``, ``component``."""
    labels = bands.select("id", "size", F.col("id").alias("component"))
    first = bands.select("id", F.slice("buckets", 1, FIRST_BANDS).alias("buckets"))
    labels = _joined(labels, _confirmed(_with_smallest(_mixed(first, labels)), texts))

    return _joined(labels, _links_within(_mixed(bands, labels), bands, texts))


def _links_within(held: DataFrame, bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Search every bucket, two portions at a time. Sketches tell which members have to be
    compared, and only the sets of these are looked at."""
    portions = F.ceil(F.col("bytes") / PORTION_BYTES)
    own = F.pmod(F.xxhash64("member.id"), portions)
    placed = held.withColumn("portion", own).withColumn("with", F.explode(F.sequence(F.lit(0), portions - 1))) \
        .select("bucket", "member.id", "component", "portion",
                F.xxhash64("bucket", F.least("portion", "with"), F.greatest("portion", "with")).alias("block"))
    close = staged(placed.join(bands, "id").repartition("block").sortWithinPartitions("block").mapInArrow(
        _with_close_ones, "block long, bucket long, id long, component long, portion long"), "close")
    return staged(close.join(bands, "id").join(_sets_of(close.select("id"), texts), "id")
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(_bucket_links, "id long, other long"), "links")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    return near_duplicates(documents(spark, folder))
