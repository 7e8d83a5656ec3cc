"""Validate records against a contract, entirely as DataFrame transforms.

Three front ends share the coercion rules of ``functions.coerce``:

* ``validate_json`` - a column of JSON text, one record per row;
* ``validate_xml`` - a column holding one XML element per row;
* ``validate_typed`` - a table whose columns already carry Spark types.

Each returns the ``keep`` columns the caller passes through (such as a row id),
the declared fields in contract order with their column types, and:

* ``_valid`` - no fatal issue (never NULL);
* ``_issues`` - every issue found, in contract order;
* ``_unmapped`` - input field names the contract does not declare;
* ``_raw`` - the input record, untouched.

Validation is a narrow (map-only) transformation: it adds no shuffle and keeps
the input's partitioning, so it scales with the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedconform.functions import kinds as K
from feedconform.functions import xml as X
from feedconform.functions.coerce import (ISSUE_DDL, PREFERENCE, conform_sql, fatal_sql, issue, issue_sql, sql_name,
                                          sql_str)
from feedconform.sources.contracts import Contract

VERDICT_COLUMNS = ("_valid", "_issues", "_unmapped", "_raw")
MALFORMED = "malformed"


def _unknown(names: str, contract: Contract) -> Column:
    """Names in the array column ``names`` that the contract does not declare,
    first occurrence order, no repeats."""
    if not contract.names:
        return F.array_distinct(F.col(names))
    declared = ", ".join(sql_str(n) for n in contract.names)
    return F.expr(f"array_distinct(filter({sql_name(names)}, n -> NOT array_contains(array({declared}), n)))")


def conformed_columns(contract: Contract, index: dict[str, int], kinds: tuple[str, ...],
                      with_binary: frozenset[str] = frozenset(), tag: str = "") -> tuple[list[Column], list[Column]]:
    """Values (aliased by field name) and issue reasons (aliased
    ``__r<tag><j>``) of ``contract``'s fields, over a staged frame holding
    ``__k<j>``/``__t<j>`` (kind and text of the field at ``index[name]``) and
    ``__malformed``."""
    values, reasons = [], []
    for spec in contract.fields:
        j = index[spec.name]
        binary = sql_name(f"__b{j}") if spec.name in with_binary else None
        value, reason = conform_sql(spec, sql_name(f"__k{j}"), sql_name(f"__t{j}"), binary, kinds)
        values.append(F.expr(f"CASE WHEN NOT `__malformed` THEN {value} END").alias(spec.name))
        reasons.append(F.expr(reason).alias(f"__r{tag}{j}"))
    return values, reasons


def issues_column(contract: Contract, index: dict[str, int], tag: str = "") -> Column:
    """The issue array of each record, from the staged reasons of
    ``conformed_columns``: one malformed issue, or the fields' issues in
    contract order."""
    issues = [issue_sql(spec, sql_name(f"__k{index[spec.name]}"), sql_name(f"__t{index[spec.name]}"),
                        sql_name(f"__r{tag}{index[spec.name]}")) for spec in contract.fields]
    malformed_issue = f"array({issue(None, None, None, None, sql_str(MALFORMED), 'true')})"
    field_issues = (f"filter(array({', '.join(issues)}), x -> x IS NOT NULL)" if issues
                    else f"CAST(array() AS array<{ISSUE_DDL}>)")
    return F.expr(f"CASE WHEN `__malformed` THEN {malformed_issue} ELSE {field_issues} END")


def rejects_column(contract: Contract, index: dict[str, int], tag: str = "") -> Column:
    """Whether a record is rejected, from the staged reasons alone."""
    fatal = [fatal_sql(sql_name(f"__r{tag}{index[n]}"), sql_name(f"__k{index[n]}")) for n in contract.names]
    return F.expr(" OR ".join(["`__malformed`", *fatal]))


def verdict(issues: Column) -> Column:
    """A record is valid when none of its issues is fatal."""
    return ~F.exists(issues, lambda x: x.getField("fatal"))


def _finish(staged: DataFrame, contract: Contract, keep: Sequence[str], kinds: tuple[str, ...],
            with_binary: frozenset[str] = frozenset(), values: bool = True) -> DataFrame:
    """Conform staged columns and attach the verdict columns.

    The result leaves through a one-row ``inline`` generator. Filters on the
    verdict (``where("_valid")``) then stop there instead of being pushed into
    the scan, where they would run the whole parse and validation a second
    time (and before the scan's rows are spread over the cluster). The
    generator also hides which of its fields are used, so reports that need
    only verdicts and issues pass ``values=False`` to leave the conformed
    values out of the plan.
    """
    index = {n: i for i, n in enumerate(contract.names)}
    conformed, reasons = conformed_columns(contract, index, kinds, with_binary)
    declared = [F.col(f"`{n}`") for n in contract.names] if values else []
    parts = [F.col(f"__k{j}") for j in index.values()] + [F.col(f"__t{j}") for j in index.values()]
    mid = staged.select(*[F.col(k) for k in keep], *(conformed if values else []), *reasons, *parts,
                        "__malformed", "__unmapped", "__raw")
    out = mid.select(
        *[F.col(k) for k in keep], *declared,
        issues_column(contract, index).alias("_issues"),
        F.col("__unmapped").alias("_unmapped"), F.col("__raw").alias("_raw"),
    )
    row = F.struct(*[F.col(k) for k in keep], *declared,
                   verdict(F.col("_issues")).alias("_valid"), "_issues", "_unmapped", "_raw")
    return out.select(F.inline(F.array(row)))


JSON_KINDS = ("int", "long", "bigint", "double", "boolean", "text")


def json_stage(df: DataFrame, column: str, names: Sequence[str], keep: Sequence[str] = (),
               extra: Sequence[Column] = ()) -> DataFrame:
    """Parse JSON text once per row and stage each named field's kind and text.

    Output: ``keep``, ``__raw``, ``__malformed``, ``__keys`` (top-level names in
    order of appearance), ``__k<j>``/``__t<j>`` for ``names[j]``, then ``extra``.
    """
    parsed = df.select(*[F.col(k) for k in keep], F.col(column).alias("__raw"),
                       K.json_fields(sql_name(column)).alias("__fields"), *extra)
    extra_names = [c for c in parsed.columns if c not in set(keep) | {"__raw", "__fields"}]
    passed = [F.col(f"`{c}`") for c in [*keep, "__raw"]]
    parts = []
    for j, name in enumerate(names):
        present, marked = K.json_field_parts("`__fields`", name)
        parts += [present.alias(f"__p{j}"), marked.alias(f"__m{j}")]
    parted = parsed.select(*passed, F.col("__fields").isNull().alias("__malformed"), K.json_names("`__fields`").alias("__keys"),
                           *[F.col(f"`{c}`") for c in extra_names], *parts)
    kinds = []
    for j in range(len(names)):
        marked = sql_name(f"__m{j}")
        kinds += [F.expr(K.kind_sql(sql_name(f"__p{j}"), marked)).alias(f"__k{j}"), F.expr(K.json_text(marked)).alias(f"__t{j}")]
    return parted.select(*passed, "__malformed", "__keys", *[F.col(f"`{c}`") for c in extra_names], *kinds)


def validate_json(df: DataFrame, column: str, contract: Contract, keep: Sequence[str] = (),
                  values: bool = True) -> DataFrame:
    """Validate JSON text records.

    A record that is not exactly one JSON object with unique keys (truncated,
    a top-level array or scalar, a repeated key) is rejected as malformed with
    NULL fields. Otherwise each declared field is conformed by its value's kind;
    null, array and object values are dropped without an issue, and unknown
    names go to ``_unmapped`` in order of appearance.
    """
    staged = json_stage(df, column, contract.names, keep)
    staged = staged.withColumn("__unmapped", F.coalesce(_unknown("__keys", contract),
                                                        F.array().cast("array<string>")))
    return _finish(staged, contract, keep, JSON_KINDS, values=values)


def json_columns(df: DataFrame, column: str, names: list[str], keep: list[str]) -> DataFrame:
    """Parse JSON text into one text column per name: a string as is, a number
    or boolean as written, NULL for null, missing, arrays and objects. A text
    that is not one JSON object with unique keys gives NULL in every column;
    ``__malformed`` says so."""
    staged = json_stage(df, column, names, keep)
    cols = [F.when(F.col(f"__k{j}").isin(*JSON_KINDS), F.col(f"__t{j}")).alias(n) for j, n in enumerate(names)]
    return staged.select(*keep, *cols, "__malformed", "__raw")


def json_verdicts(df: DataFrame, column: str, contracts: dict[str, Contract],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Verdicts of one JSON feed under several contracts, from a single parse.

    Returns ``keep``, ``__keys`` (names in order of appearance), ``__malformed``
    and one boolean column per entry of ``contracts``.
    """
    names = list(dict.fromkeys(n for c in contracts.values() for n in c.names))
    index = {n: j for j, n in enumerate(names)}
    staged = json_stage(df, column, names, keep)
    reasons = []
    for j, contract in enumerate(contracts.values()):
        reasons += conformed_columns(contract, index, JSON_KINDS, tag=f"{j}_")[1]
    parts = [F.col(f"__k{j}") for j in index.values()]
    mid = staged.select(*[F.col(k) for k in keep], "__keys", "__malformed", *parts, *reasons)
    out = mid.select(*[F.col(k) for k in keep], "__keys", "__malformed",
                     *[(~rejects_column(c, index, f"{j}_")).alias(f"__v{j}") for j, c in enumerate(contracts.values())])
    row = F.struct(*[F.col(k) for k in keep], "__keys", "__malformed",
                   *[F.col(f"__v{j}").alias(label) for j, label in enumerate(contracts)])
    return out.select(F.inline(F.array(row)))


def xml_stage(df: DataFrame, column: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse one XML element per row: ``__xml`` (decoded children and
    ``_corrupt_record``), ``__xml_names`` and ``__xml_contents`` (top-level
    children in document order), ``__raw``."""
    element = X.XmlElement(F.col(column), list(names))
    return df.select(*[F.col(k) for k in keep], F.col(column).alias("__raw"), *element.columns())


def validate_xml(df: DataFrame, column: str, contract: Contract, keep: Sequence[str] = (),
                 values: bool = True) -> DataFrame:
    """Validate XML elements, one per row.

    A child's value is its decoded, trimmed text and is of kind text; an empty
    or self-closing child gives ''. A child holding elements is nested and a
    missing child is NULL, both without an issue. A malformed element is one
    rejected row with NULL fields. Other child names, compared exactly, go to
    ``_unmapped`` in document order.
    """
    parsed = xml_stage(df, column, contract.names, keep)
    malformed = X.malformed()
    base = [F.col(k) for k in keep] + [F.col("__raw"), malformed.alias("__malformed")]
    parts = []
    for i, spec in enumerate(contract.fields):
        parts += [X.present(spec.name).alias(f"__p{i}"), X.is_nested(spec.name).alias(f"__n{i}"),
                  F.col("__xml").getField(spec.name).alias(f"__v{i}")]
    unmapped = F.when(malformed, F.array().cast("array<string>")).otherwise(_unknown("__xml_names", contract))
    parted = parsed.select(*base, *parts, unmapped.alias("__unmapped"))
    staged_cols = [F.col(k) for k in keep] + [F.col("__raw"), F.col("__malformed"), F.col("__unmapped")]
    for i in range(len(contract.fields)):
        p, n, v = F.col(f"__p{i}"), F.col(f"__n{i}"), F.col(f"__v{i}")
        kind = F.when(~p, F.lit("missing")).when(n, F.lit("nested")).otherwise(F.lit("text"))
        staged_cols += [kind.alias(f"__k{i}"), F.when(p & ~n & ~F.col("__malformed"), v).alias(f"__t{i}")]
    staged = parted.select(*staged_cols)
    return _finish(staged, contract, keep, ("text",), values=values)


def validate_typed(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Validate a table whose columns carry Spark types.

    Each value's kind comes from its column type (integers sized by value).
    Columns the contract does not declare (other than ``keep``) are reported in
    ``_unmapped`` for the rows where they hold a value; ``_raw`` is the row as
    JSON.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    staged_cols = [F.col(k) for k in keep]
    payload = [c for c in df.columns if c not in keep]
    raw = F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload])) if payload else F.lit("{}")
    staged_cols += [raw.alias("__raw"), F.lit(False).alias("__malformed")]
    binaries = set()
    for i, spec in enumerate(contract.fields):
        if spec.name in types:
            col = F.col(f"`{spec.name}`")
            kind, text = K.typed_kind(col, types[spec.name])
            if kind is not None and "binary" in str(types[spec.name]).lower():
                staged_cols.append(col.alias(f"__b{i}"))
                binaries.add(spec.name)
        else:
            kind, text = F.lit("missing"), F.lit(None).cast("string")
        staged_cols += [kind.alias(f"__k{i}"), text.alias(f"__t{i}")]
    extra = [c for c in payload if c not in contract.names]
    unmapped = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNotNull(), F.lit(c)) for c in extra])) \
        if extra else F.array().cast("array<string>")
    staged_cols.append(unmapped.alias("__unmapped"))
    staged = df.select(*staged_cols)
    return _finish(staged, contract, keep, tuple(PREFERENCE), frozenset(binaries))


def json_unmapped(df: DataFrame, column: str, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``_unmapped`` of JSON text records, exactly as
    ``validate_json`` reports them, without conforming any value: reports
    that need only the names skip the per-field work."""
    staged = json_stage(df, column, [], keep)
    unmapped = F.coalesce(_unknown("__keys", contract), F.array().cast("array<string>"))
    return staged.select(*[F.col(k) for k in keep], unmapped.alias("_unmapped"))


def xml_unmapped(df: DataFrame, column: str, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``_unmapped`` of XML elements, exactly as ``validate_xml``
    reports them (empty for a malformed element), without conforming values."""
    parsed = xml_stage(df, column, contract.names, keep)
    unmapped = F.when(X.malformed(), F.array().cast("array<string>")).otherwise(_unknown("__xml_names", contract))
    return parsed.select(*[F.col(k) for k in keep], unmapped.alias("_unmapped"))

# ----------------------------------------------------------- after validation


def filter_valid(validated: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Valid records with the declared columns only (no verdict columns)."""
    return validated.where(F.col("_valid")).select(*keep, *[F.col(f"`{n}`") for n in contract.names])


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("_valid"))


def issue_message(i: Column) -> Column:
    """Readable text of one issue, naming the field and the value."""
    field, value, kind = i.getField("field"), F.coalesce(i.getField("value"), F.lit("null")), i.getField("kind")
    accepted = F.coalesce(i.getField("accepted"), F.lit(""))
    reason = i.getField("reason")
    return (
        F.when(reason == MALFORMED, F.lit("Malformed record, not one well-formed object. "))
        .when(reason == "parse_error",
              F.concat(field, F.lit(" takes "), accepted, F.lit(", which the text "), value, F.lit(" does not spell. ")))
        .otherwise(F.concat(field, F.lit(" takes "), accepted, F.lit(" but holds the "), kind, F.lit(" value "), value,
                            F.lit(". ")))
    )


def error_message(issues: Column) -> Column:
    """Fatal issue messages joined with no separator, double quotes removed."""
    fatal = F.filter(issues, lambda i: i.getField("fatal"))
    return F.replace(F.array_join(F.transform(fatal, issue_message), ""), F.lit('"'), F.lit(""))


def reject_records(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected records with their error line: messages, ``||``, payload."""
    message = error_message(F.col("_issues"))
    return rejected(validated).select(
        *keep, message.alias("message"), F.col("_raw").alias("payload"),
        F.concat(message, F.lit("||"), F.col("_raw")).alias("line"),
    )


def fatal_reasons(issues: Column) -> Column:
    """Distinct reasons of the fatal issues, sorted."""
    return F.array_sort(F.array_distinct(F.transform(F.filter(issues, lambda i: i.getField("fatal")),
                                                     lambda i: i.getField("reason"))))


def clean_json(validated: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Each valid record as flat JSON of its declared, non-NULL, coerced fields."""
    record = F.struct(*[F.col(f"`{n}`") for n in contract.names])
    return validated.where(F.col("_valid")).select(*keep, F.to_json(record).alias("json"))
