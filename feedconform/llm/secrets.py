"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings. Other strings of 20 or more characters with letters and
digits go through a battery of randomness tests for their encoding: chi-squared
uniformity of the alphabet, the number of runs, and serial correlation. Strings
whose combined p-value is too small for random ones are taken as ordinary. That
cut is set per length class by false-discovery control (Benjamini-Hochberg), as
short strings give the tests less power. What passes is reported as ``random``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedconform.llm.staging import documents, staged

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.01
# Lengths from which a class begins.
LENGTH_CLASSES = (20, 28, 40, 64, 128)
# p-values are rounded to this many steps per power of ten for the cut.
STEPS = 10
# Encodings: letters that a string is limited to, and the alphabet in order.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(kind: str, pattern: str, group: int = 0, least: int = 0) -> str:
    """SQL for the spans of a pattern in ``text``, in order, as structs.

    The text between matches comes from splitting at the pattern, so the lengths
    of both give the places. Matches whose ``group`` is too short are left out.
    """
    found = f"regexp_extract_all(text, {sql_text(pattern)}, 0)"
    return f"""IF(text RLIKE {sql_text(pattern)}, filter(aggregate(
        arrays_zip(split(text, {sql_text(pattern)}, -1), {found},
                   regexp_extract_all(text, {sql_text(pattern)}, {group})),
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<begin:int,end:int,kind:int,value:string,size:int>>)),
        (s, x) -> named_struct('at', s.at + length(x.`0`) + coalesce(length(x.`1`), 0), 'spans',
            IF(x.`1` IS NULL, s.spans, array_append(s.spans, named_struct(
                'begin', s.at + length(x.`0`), 'end', s.at + length(x.`0`) + length(x.`1`),
                'kind', {KINDS.index(kind)}, 'value', x.`1`, 'size', length(x.`2`))))),
        s -> s.spans), s -> s.size >= {least}), array())"""


def upper_tail(z: str) -> str:
    """SQL for the chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return f"greatest(1 / (1 + exp(least(1.5976 * ({z}) + 0.070566 * pow({z}, 3), 700))), 1e-300)"


def randomness(tokens: DataFrame) -> DataFrame:
    """Add the p-value ``p`` of the battery for each string ``value``: small if it is not random."""
    encoding = F.expr("CASE " + " ".join(
        f"WHEN value RLIKE {sql_text(p)} THEN {sql_text(a)}" for _, p, a in ENCODINGS if p)
        + f" ELSE {sql_text(ENCODINGS[-1][2])} END")
    coded = tokens.withColumn("alphabet", encoding).withColumn("plain", F.expr(
        "translate(IF(length(alphabet) < 64, lower(value), value), '-_=', '+/')"))
    coded = coded.withColumn("places", F.expr("transform(filter(split(plain, ''), c -> c <> ''), c -> instr(alphabet, c) - 1)"))
    total = "aggregate({}, 0D, (s, x) -> s + x)"
    pairs = "zip_with(slice(places, 1, size(places) - 1), slice(places, 2, size(places) - 1), (a, b) -> {})"
    return (
        coded.withColumn("n", F.expr("double(size(places))")).withColumn("k", F.expr("double(length(alphabet))"))
        .withColumn("squares", F.expr(total.format(
            "transform(array_distinct(places), p -> pow(length(plain) - length(replace(plain, substr(alphabet, p + 1, 1), '')), 2))")))
        .withColumn("z_uniform", F.expr("(squares * k / n - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)"))
        .withColumn("high", F.expr(total.format("transform(places, p -> double(p * 2 >= k))")))
        .withColumn("runs", F.expr("1 + " + total.format(pairs.format("double((a * 2 >= k) <> (b * 2 >= k))"))))
        .withColumn("z_runs", F.expr("(runs - 1 - (n - 1) / 2) / sqrt((n - 1) / 4)"))
        .withColumn("z_serial", F.expr(total.format(pairs.format("(a - (k - 1) / 2) * (b - (k - 1) / 2)"))
                                       + " / ((k * k - 1) / 12) / sqrt(n - 1)"))
        # Fisher's combination of three tests has six degrees of freedom.
        .withColumn("half", F.expr(f"-(ln({upper_tail('z_uniform')}) + ln(least(1, 2 * {upper_tail('abs(z_runs)')}))"
                                   f" + ln(least(1, 2 * {upper_tail('abs(z_serial)')})))"))
        .withColumn("p", F.expr("greatest(exp(-half) * (1 + half + half * half / 2), 1e-300)")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of credentials per document.

    ``docs`` needs ``doc_id`` (unique, not NULL) and ``text``; other columns are
    ignored. Returns ``doc_id`` and ``spans``, an array of ``begin``, ``end`` (code
    points, end exclusive), ``kind`` (index into ``KINDS``) and ``value``, by begin and
    kind. Random-looking strings are left out where they overlap a known form. NULL
    and empty texts have no spans. An empty table gives an empty result.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.expr(f"concat({matches('assign', ASSIGN, 2, 8)}, {matches('access', ACCESS, 0, 16)},"
                         f" {matches('hex', HEX)})").alias("known"),
        F.expr(f"filter({matches('random', TOKEN)}, s -> s.value RLIKE '[0-9]' AND s.value RLIKE '[A-Za-z]')").alias("tokens"))
    found = staged(found.select("doc_id", "known", F.expr(
        "filter(tokens, t -> NOT exists(known, s -> s.begin < t.end AND t.begin < s.end))").alias("tokens")), "spans")
    tested = randomness(found.select("doc_id", F.inline("tokens"))) \
        .withColumn("length_class", F.expr(" + ".join(f"int(size >= {n})" for n in LENGTH_CLASSES))) \
        .withColumn("step", F.ceil(F.log10("p") * STEPS)) \
        .select("doc_id", "begin", "end", "kind", "value", "size", "length_class", "step")
    # At most a few thousand rows: the steps of each length class.
    steps = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    own = Window.partitionBy("length_class")
    cut = steps.withColumn("below", F.sum("n").over(own.orderBy("step"))).withColumn("all", F.sum("n").over(own)) \
        .where(F.pow(F.lit(10.0), F.col("step") / STEPS) <= FALSE_DISCOVERIES * F.col("below") / F.col("all")) \
        .groupBy("length_class").agg(F.max("step").alias("cut"))
    random = tested.join(F.broadcast(cut), "length_class", "left").where("cut IS NULL OR step > cut") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "kind", "value", "size")).alias("more"))
    return found.join(random, "doc_id", "left").select("doc_id", F.expr("""transform(
        array_sort(concat(known, coalesce(more, array())), (a, b) -> CASE WHEN a.begin <> b.begin THEN a.begin - b.begin
            ELSE a.kind - b.kind END),
        s -> named_struct('begin', s.begin, 'end', s.end, 'kind', s.kind, 'value', s.value))""").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each row of the ``documents`` table."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    joined = f"concat_ws(',', transform({{}}, s -> concat_ws(':', array({names})[s.kind], s.begin, s.end)))"
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *(F.expr(f"bigint(size(filter(spans, s -> s.kind = {i})))").alias(f"n_{KINDS[i]}") for i in range(3)),
        F.sha2(F.expr(joined.format("filter(spans, s -> s.kind < 3)")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))
