"""Joining clean feeds on exact text keys.

Keys match by exact text (case, blanks and Unicode form matter) and a NULL key
never matches. Repeated right-side keys multiply left rows, as a left outer
join does.

Scale notes. The join is a plain equi-join, so Catalyst picks the strategy: a
broadcast hash join when the right side's measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (a size-checked broadcast), otherwise
a sort-merge join on the keys. A hot key on the left (one account can hold a
large share of all activity) is split at run time by adaptive execution's skew
handling (``spark.sql.adaptive.skewJoin.enabled``), which divides the skewed
left partition into several tasks that each read the matching right rows.
Reports that only need counts aggregate both sides per key first, so their
join sees one row per key on each side and has no hot key at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def all_present(names: Sequence[str]) -> Column:
    """Every named column is non-NULL (a NULL key can never match)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def left_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left outer equi-join keeping all columns of both sides, left first."""
    joined = left.join(right, key_condition(left, right, pairs), "left")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns])


def unmatched(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left rows with no matching right row (NULL keys never match)."""
    rkeys = [rk for _, rk in pairs]
    keys = right.select(*rkeys).where(all_present(rkeys))
    return left.join(keys, key_condition(left, keys, pairs), "left_anti")


def match_counts(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                 group: Sequence[str]) -> DataFrame:
    """Per left ``group``: rows, rows with a match, and rows a left join yields.

    Both sides are first reduced to one row per key (partial aggregation runs
    map-side), so the join works on distinct keys only.
    """
    lkeys = [lk for lk, _ in pairs]
    rkeys = [rk for _, rk in pairs]
    per_key = left.groupBy(*dict.fromkeys([*group, *lkeys])).agg(F.count(F.lit(1)).alias("__n"))
    right_keys = (right.where(all_present(rkeys)).groupBy(*rkeys).agg(F.count(F.lit(1)).alias("__m")))
    joined = per_key.join(right_keys, key_condition(per_key, right_keys, pairs), "left")
    m = F.coalesce(right_keys["__m"], F.lit(0))
    return joined.groupBy(*[per_key[g] for g in group]).agg(
        F.sum(per_key["__n"]).cast("bigint").alias("rows"),
        F.sum(F.when(m > 0, per_key["__n"]).otherwise(F.lit(0))).cast("bigint").alias("matched"),
        F.sum(per_key["__n"] * F.greatest(m, F.lit(1))).cast("bigint").alias("joined_rows"),
    )


def join_as_of(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], left_date: Column,
               right_date: Column, order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Every left row once, with the latest right row of its key on or before its date.

    Of right rows with the same date, the greatest by ``order`` counts. ``take`` names the
    right columns to add, all NULL where no right row qualifies; a NULL key or date never
    does.

    Only one row per key and date takes part in the search: the greatest right row of
    a date stands for that date, and left rows of the same date share their answer. So
    a hot key costs as many rows as it has dates. The answers then go back to the left
    rows by an ordinary equi-join, whose hot keys adaptive execution splits.
    """
    keys = [f"__key{i}" for i in range(len(pairs))]
    on = [*keys, "__date"]
    asked = left.select("*", *[left[lk].alias(k) for k, (lk, _) in zip(keys, pairs)], left_date.alias("__date"))
    offered = right.select(*[right[rk].alias(k) for k, (_, rk) in zip(keys, pairs)], right_date.alias("__date"),
                           F.struct(*order, F.struct(*take).alias("__take")).alias("__row")).where(all_present(on))
    latest = offered.groupBy(*on).agg(F.max("__row").alias("__row"))
    wanted = asked.select(*on).where(all_present(on)).distinct()
    both = latest.withColumn("__asked", F.lit(False)).unionByName(
        wanted.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    # Right rows come before left ones of the same date.
    so_far = Window.partitionBy(*keys).orderBy("__date", "__asked").rowsBetween(Window.unboundedPreceding, 0)
    answers = both.withColumn("__row", F.last("__row", ignorenulls=True).over(so_far)).where("__asked") \
        .select(*on, F.col("__row.__take").alias("__take"))
    return asked.join(answers, on, "left").select(*[asked[c] for c in left.columns],
                                                  *[F.col(f"__take.`{c}`").alias(c) for c in take])
