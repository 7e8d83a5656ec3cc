"""Find documents that hold benchmark items, by SimHash of item-sized windows.

A window is as long as a benchmark item, or the whole of a shorter document. It
lies where the document shares a five-word shingle with the item: without a shared
shingle, no similarity is possible.
Windows and items get 64-bit SimHash fingerprints. The fingerprints are indexed
by eight blocks of eight bits; two that differ in at most 23 bits differ in at
most two bits of some block, so looking up every block value within two bits
finds all of them. Candidates are then verified on their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedconform.llm.staging import documents, staged

WIDTH = 5
LEAST_SIMILARITY = 0.75
RADIUS = 23
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2


def words(text: str) -> Column:
    """Lower-cased words of a text column."""
    return F.expr(rf"filter(split(lower({text}), '[\\x20\\x09-\\x0D]+'), w -> w <> '')")


def hashes(source: str) -> str:
    """SQL for the hash of each shingle of a word array, in order; with fewer words there is none."""
    taken = ", ".join(f"{source}[i + {k}]" for k in range(WIDTH))
    return f"""IF(size({source}) < {WIDTH}, CAST(array() AS array<bigint>),
        transform(sequence(0, greatest(0, size({source}) - {WIDTH})), i -> xxhash64({taken})))"""


def shingles(source: str) -> Column:
    """Distinct shingles (hash ``h``, weight ``w``: its letters) of a word array."""
    taken = ", ".join(f"w[i + {k}]" for k in range(WIDTH))
    letters = " + ".join(f"length(w[i + {k}])" for k in range(WIDTH))
    # The outer transform evaluates the words once.
    return F.expr(f"""array_distinct(flatten(transform(array({source}), w -> transform(sequence(0, size(w) - {WIDTH}),
                  i -> named_struct('h', xxhash64({taken}), 'w', {letters})))))""")


def fingerprint(source: str) -> Column:
    """SimHash of a shingle array: each bit is the weighted majority of the hashes' bits."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF(
        aggregate({source}, 0L, (s, x) -> s + IF((shiftrightunsigned(x.h, b) & 1) = 1, x.w, -x.w)) > 0,
        shiftleft(1L, b), 0L))""")


def blocks(source: str) -> Column:
    """The blocks of a fingerprint, each numbered in its upper bits."""
    return F.expr(f"""transform(sequence(0, {BLOCKS - 1}), b ->
        b * {1 << BLOCK_BITS} + (shiftrightunsigned({source}, b * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}))""")


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns one row per pair: ``doc_id``, ``item_id``,
    ``start`` (word at which the most similar window begins), ``n_words`` (of the
    item) and ``similarity`` (weighted Jaccard of the shingles, 0.75 or more).
    A document shorter than an item is compared with it as a whole. NULL texts, and
    items and documents of fewer than five words, match nothing; equal items are all
    reported. Empty tables give an empty result.
    """
    listed = items.select("item_id", words("text").alias("words")).where(F.size("words") >= WIDTH) \
        .select("item_id", F.size("words").alias("n_words"), shingles("words").alias("shingles"),
                F.expr(f"transform({hashes('words')}, (h, i) -> named_struct('at', i, 'h', h))").alias("places"))
    # Item ids may repeat, so each entry gets a number of its own.
    listed = staged(listed.withColumn("print", fingerprint("shingles")).withColumn("entry", F.monotonically_increasing_id()),
                    "benchmark")
    anchors = listed.select("n_words", F.inline("places")).distinct()

    positions = docs.select("doc_id", words("text").alias("words")).where(F.size("words") >= WIDTH) \
        .select("doc_id", F.size("words").alias("size"), F.posexplode(F.expr(hashes("words"))).alias("place", "h"))
    starts = positions.join(anchors, "h").select(
        "doc_id", "n_words", F.expr("int(greatest(least(place - at, size - n_words), 0))").alias("start")) \
        .groupBy("doc_id").agg(F.collect_set(F.struct("n_words", "start")).alias("found"))
    # The list of windows grows with the corpus, so it must not be broadcast, however small it is.
    # The text is smaller than its word array, so it is split after the join.
    windows = docs.select("doc_id", "text").join(starts.hint("merge"), "doc_id") \
        .select("doc_id", words("text").alias("words"), "found").select("doc_id", "words", F.inline("found")) \
        .select("doc_id", "n_words", "start", F.expr("array_join(slice(words, start + 1, n_words), ' ')").alias("window"))
    own = shingles("split(window, ' ')")
    windows = windows.withColumn("own", own).withColumn("own_print", fingerprint("own")).drop("own")

    near = F.expr(f"""filter(sequence(0, {(1 << BLOCK_BITS) - 1}), m -> bit_count(m) <= {BLOCK_RADIUS})""")
    index = listed.select("entry", "n_words", "print", F.explode(blocks("print")).alias("block"), near.alias("near")) \
        .select("entry", "n_words", "print", F.explode(F.expr("transform(near, m -> block ^ m)")).alias("block"))
    # Fingerprints can meet in several blocks; the first one counts.
    first = f"""filter(sequence(0, {BLOCKS - 1}), b -> bit_count(shiftrightunsigned(own_print ^ print, b * {BLOCK_BITS})
        & {(1 << BLOCK_BITS) - 1}) <= {BLOCK_RADIUS})[0]"""
    found = windows.withColumn("block", F.explode(blocks("own_print"))).join(index, ["n_words", "block"]) \
        .where(F.expr(f"bit_count(own_print ^ print) <= {RADIUS} AND block div {1 << BLOCK_BITS} = {first}")) \
        .join(listed.select("entry", "item_id", "shingles"), "entry").withColumn("own", own)
    weight = "aggregate({}, 0L, (s, x) -> s + x.w)"
    common = F.expr(weight.format("array_intersect(own, shingles)"))
    total = F.expr(f"{weight.format('own')} + {weight.format('shingles')}") - common
    return found.withColumn("similarity", common / total).where(F.col("similarity") >= LEAST_SIMILARITY) \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best")) \
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it holds."""
    return benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
