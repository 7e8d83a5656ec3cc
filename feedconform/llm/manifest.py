"""A Merkle manifest: one digest for a data set, and a proof for each document.

The documents of a source, by ``doc_id``, are the leaves of a tree in which up to
16 neighbours share a parent. The roots of the sources are the leaves of the
tree above. Whoever holds the top digest can check any single document with the
digests beside its path, without reading the rest.

Leaves are dealt to blocks of 256. Each block hashes the levels below its own root.
The blocks then work as in a butterfly: in every round, blocks at the same place
of up to 16 neighbouring subtrees swap the roots of these subtrees, and each
computes the parent for itself. So every block gains the upper part of its
proofs on the way up, and no pass leads back down. Text is read once, and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedconform.llm.staging import documents, staged

FANOUT = 16
BLOCK = FANOUT ** 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One level of a proof: the digests to the left and to the right, each in order.
BESIDE = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(values: list[Column]) -> Column:
    """The digest of a row: each value with its length in bytes, ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                    for t in texts])


def placed(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group by ``order``, from 0, as ``place``, and give the
    group's ``size``. No task holds a whole group: rows are dealt by range,
    numbered within each range, and moved on by the counts of the ranges before."""
    dealt = staged(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), name)
    counts = dealt.groupBy(group, "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    sizes = counts.select(F.col(group).alias("of"), F.col("part").alias("range"), F.sum("n").over(whole).alias("size"),
                          (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("earlier"))
    number = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return dealt.withColumn("number", number) \
        .join(sizes, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("range"))) \
        .withColumn("place", F.col("earlier") + F.col("number")).drop("part", "number", "of", "range", "earlier")


def swapped(nodes: DataFrame, tree: str) -> DataFrame:
    """Give every node the digests beside its path, as ``beside``, and its tree's ``top``.

    ``nodes`` holds ``tree``, ``place`` (from 0), ``size`` (of the tree) and ``node``. In
    round r, a subtree spans 16^r nodes. The nodes at the same place of 16
    neighbouring subtrees meet. Where the last subtree is too short to have a node
    at every place, its nodes also speak for the places that are missing.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    nodes = nodes.withColumn("top", F.col("node")).withColumn("beside", F.expr(f"CAST(array() AS array<{BESIDE}>)"))
    span = 1
    while span < largest:
        first = F.floor(F.col("place") / span) * span
        group = F.floor(F.col("place") / (span * FANOUT))
        present = F.least(F.lit(span), F.col("size") - first)
        # Only places that a fuller subtree of the same group has.
        wanted = F.when(first > group * span * FANOUT, F.lit(span)).otherwise(present)
        heard = nodes.withColumn("at", F.explode(F.sequence(F.col("place") - first, wanted - 1, present))) \
            .withColumn("own", F.col("at") == F.col("place") - first).withColumn("group", group) \
            .withColumn("turn", F.floor(F.col("place") / span) % FANOUT)
        meeting = Window.partitionBy(tree, "group", "at").orderBy("turn").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        heard = heard.withColumn("roots", F.collect_list("top").over(meeting)).where("own")
        turn, grows = F.col("turn").cast("int"), F.col("size") > span
        nodes = heard.withColumn("beside", F.when(grows, F.concat("beside", F.array(beside("roots", turn))))
                                 .otherwise(F.col("beside"))) \
            .withColumn("top", F.when(grows, F.sha2(F.array_join("roots", ""), 256)).otherwise(F.col("top"))) \
            .drop("at", "own", "group", "turn", "roots")
        span *= FANOUT
    return nodes


def beside(run: str | Column, turn: Column) -> Column:
    """The digests of a run before and after the one at ``turn``."""
    run = F.col(run) if isinstance(run, str) else run
    return F.struct(F.array_join(F.slice(run, 1, turn), "").alias("before"),
                    F.array_join(F.slice(run, turn + 2, F.lit(FANOUT)), "").alias("after"))


def runs(nodes: Column) -> Column:
    """The parents of a block's nodes."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def folded(node: Column, proof: Column) -> Column:
    """The top digest that follows from one leaf and its proof."""
    return F.aggregate(proof, node, lambda below, p: digest(p["before"], below, p["after"]))


def build_manifest(docs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Hash the documents of each source, and the sources, into one tree.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns
    are ignored. ``extra`` names further expressions over these to keep. Returns one row per
    document: ``doc_id``, the extra ones, ``leaf``, ``subroot`` (of its source), ``root``, and
    ``proof``, which lists the digests beside its path from the leaf up, those to the left
    (``before``) and to the right (``after``) of each level.

    A NULL value is hashed as such; a NULL source comes before all others, and a NULL
    ``doc_id`` before others of its source. Rows that share a ``doc_id`` are ordered by
    their digest. A source with one document has its leaf as root. An empty table gives an
    empty result.
    """
    extra = extra or {}
    leaves = docs.select(F.col("doc_id"), F.col("source"), leaf([F.col(f) for f in FIELDS]).alias("leaf"),
                         F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in extra.items()]).alias("extra"))
    leaves = placed(leaves, "source", ["doc_id", "leaf"], "manifest-leaves")
    number = (F.col("place") % BLOCK).cast("int")
    blocks = staged(leaves.groupBy("source", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct(number.alias("number"), "doc_id", "leaf", "extra"))).alias("leaves")),
        "manifest-blocks").withColumn("nodes", F.col("leaves.leaf"))
    # One or two levels lie within a block, as far as its source has them.
    parents = runs(F.col("nodes"))
    own = F.when(F.col("size") == 1, F.col("nodes")[0]).when(F.col("size") <= FANOUT, parents[0]) \
        .otherwise(F.sha2(F.array_join(parents, ""), 256))
    upper = staged(swapped(blocks.select("source", F.col("block").alias("place"),
                                         F.ceil(F.col("size") / BLOCK).alias("size"), own.alias("node")), "source"),
                   "manifest-upper")
    # The sources do the same among themselves.
    sources = placed(upper.where("place = 0").select(F.lit(0).alias("all"), "source", F.col("top").alias("node"),
                                                     F.col("size").alias("blocks")), "all", ["source"], "manifest-sources")
    sources = swapped(sources, "all")
    # A source's part of the proof goes to its blocks in portions, so that no task gets all blocks of a large one.
    portions = sources.select(F.col("source").alias("of"), F.col("top").alias("root"), F.col("beside").alias("above"),
                              F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / BLOCK))).alias("portion"))
    upper = upper.join(portions, F.col("source").eqNullSafe(F.col("of"))
                       & (F.floor(F.col("place") / BLOCK) == F.col("portion"))) \
        .select("of", F.col("place").alias("at"), F.col("top").alias("subroot"), "root",
                F.concat("beside", "above").alias("above"))
    whole = blocks.withColumn("parents", parents).join(
        upper, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    single = F.expr(f"CAST(array() AS array<{BESIDE}>)")

    def proof(i: Column) -> Column:
        run = F.floor(i / FANOUT).cast("int")
        low = beside(F.slice(F.col("nodes"), run * FANOUT + 1, F.lit(FANOUT)), i % FANOUT)
        within = F.when(F.col("size") == 1, single).when(F.col("size") <= FANOUT, F.array(low)) \
            .otherwise(F.array(low, beside("parents", run)))
        return F.concat(within, F.col("above"))

    rows = F.transform("leaves", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["extra"].alias("extra"),
                                                    x["leaf"].alias("leaf"), proof(x["number"]).alias("proof")))
    return whole.select("subroot", "root", F.inline(rows)).select(
        "doc_id", *[F.col(f"extra.{n}") for n in extra], "leaf", "subroot", "root", "proof")


def altered_leaf() -> Column:
    """The leaf of a fifth of the documents as it would be with their text in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    changed = F.translate("text", upper, upper.lower())
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                  leaf([changed if f == "text" else F.col(f) for f in FIELDS]))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of the ``documents`` table, then check a copy in which some texts
    were altered against it: only untouched documents still lead to the root."""
    listed = build_manifest(documents(spark, folder), {"altered": altered_leaf()})
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    return listed.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
