"""Conforming one value to a contract field, as native Spark expressions.

A value's kind (see ``kinds``) picks the branch: the first type in the kind's
preference order that the field accepts. The union's own order never matters,
and a failed parse never falls through to the next branch. The chosen branch
value is then widened to the field's single column type.

Because the field and its accepted branches are known when the plan is built,
each kind compiles to one fixed arm of a ``CASE`` expression; nothing is looked
up per row and nothing leaves the JVM. The expressions are written as Spark SQL
text and handed to Spark in one piece per column, so building the plan for a
wide contract stays cheap on the driver.

Arguments named ``kind``, ``text`` and ``binary`` are SQL expressions, usually
a quoted column name such as ``sql_name("__k0")``.
"""

from __future__ import annotations

from dataclasses import dataclass

from feedconform.sources.contracts import AVRO_TO_SPARK, FieldSpec

# Branch types tried for each input kind, most preferred first.
PREFERENCE = {
    "int": ("int", "long", "float", "double", "string"),
    "long": ("long", "int", "float", "double", "string"),
    "bigint": ("string", "double", "float"),
    "double": ("double", "float", "int", "long", "string"),
    "float": ("float", "double", "int", "long", "string"),
    "boolean": ("boolean", "string"),
    "text": ("string", "double", "float", "int", "long", "boolean"),
    "binary": ("bytes",),
}

# Kinds whose value is dropped with a non-fatal issue when no branch fits;
# every other scalar kind then rejects the record.
LENIENT_KINDS = ("int", "bigint", "binary")

# Text accepted by a floating-point parse, after trimming control characters
# and blanks: an optional sign, then ASCII digits with point and exponent, or
# exactly NaN or Infinity.
FLOAT_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
# Text accepted by an integer parse: an optional sign and ASCII digits, no blanks.
INT_TEXT = r"\A[+-]?[0-9]+\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

ISSUE_DDL = "struct<field:string,kind:string,value:string,accepted:string,reason:string,fatal:boolean>"


def sql_str(value: str | None) -> str:
    """A Spark SQL string literal (NULL for None)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def _case(arms: list[tuple[str, str]], otherwise: str | None = None) -> str | None:
    if not arms:
        return otherwise
    body = " ".join(f"WHEN {c} THEN {v}" for c, v in arms)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"(CASE {body}{tail} END)"


# Leading or trailing characters up to U+0020, which Java's trim removes.
TRIM_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def java_trim(text: str) -> str:
    """Remove leading and trailing characters up to U+0020, as Java's trim does."""
    return f"regexp_replace({text}, {sql_str(TRIM_EDGES)}, '')"


def _bound(n: int, spark_type: str) -> str:
    return f"CAST({sql_str(str(n))} AS {spark_type})"


def saturate(value: str, spark_type: str) -> str:
    """Truncate a double toward zero and hold it within an integer type's bounds.

    NaN gives NULL. The range is checked before casting, so an out-of-range
    value never goes through a failing cast (which costs an exception inside
    Spark). ``greatest``/``least`` are avoided because they turn NULL into a
    bound.
    """
    if spark_type.lower() == "int":
        lo, hi, below, above = INT_MIN, INT_MAX, "-2147483649.0D", "2147483648.0D"
    else:
        # 2^63 is exact as a double; so is -2^63, which the long range includes.
        lo, hi, below, above = LONG_MIN, LONG_MAX, "-9223372036854775808.0D", "9223372036854775808.0D"
    return (f"(CASE WHEN isnan({value}) THEN NULL WHEN {value} >= {above} THEN {_bound(hi, spark_type)} "
            f"WHEN {value} <= {below} THEN {_bound(lo, spark_type)} ELSE CAST({value} AS {spark_type}) END)")


def preferred_branch(kind: str, spec: FieldSpec) -> str | None:
    """The branch a value of ``kind`` takes in ``spec``, or None if none fits."""
    for branch in PREFERENCE.get(kind, ()):
        if spec.accepts(branch):
            return branch
    return None


@dataclass
class Arm:
    """How one kind is conformed to one branch (SQL expressions)."""

    value: str
    ok: str | None = None
    fail_reason: str = "parse_error"


def branch_arm(kind: str, branch: str, text: str, binary: str | None) -> Arm:
    """Value of ``kind`` (given as text) converted to ``branch``'s own type."""
    if kind in ("int", "long", "bigint"):
        if branch == "int":
            if kind == "int":
                return Arm(f"TRY_CAST({text} AS INT)")
            return Arm(f"CAST((CASE WHEN startswith({text}, '-') THEN {INT_MIN} ELSE {INT_MAX} END) AS INT)")
        if branch == "long":
            return Arm(f"TRY_CAST({text} AS BIGINT)")
        if branch in ("float", "double"):
            return Arm(f"TRY_CAST({text} AS {branch.upper()})")
        if branch == "string":
            return Arm(text if kind == "bigint" else f"CAST(TRY_CAST({text} AS BIGINT) AS STRING)")
    if kind in ("double", "float"):
        d = f"TRY_CAST({text} AS DOUBLE)"
        if branch == "double":
            return Arm(d)
        if branch == "float":
            return Arm(f"TRY_CAST({text} AS FLOAT)" if kind == "float" else f"CAST({d} AS FLOAT)")
        if branch in ("int", "long"):
            typ = "INT" if branch == "int" else "BIGINT"
            return Arm(saturate(d, typ), f"(NOT isnan({d}))", "type_mismatch")
        if branch == "string":
            return Arm(f"CAST({d} AS STRING)" if kind == "double"
                       else f"CAST(TRY_CAST({text} AS FLOAT) AS STRING)")
    if kind == "boolean":
        if branch == "boolean":
            return Arm(f"({text} = 'true')")
        if branch == "string":
            return Arm(text)
    if kind == "text":
        if branch == "string":
            return Arm(text)
        if branch in ("double", "float"):
            trimmed = java_trim(text)
            ok = f"({trimmed} RLIKE {sql_str(FLOAT_TEXT)})"
            return Arm(f"(CASE WHEN {ok} THEN TRY_CAST({trimmed} AS {branch.upper()}) END)", ok)
        if branch in ("int", "long"):
            typ = "INT" if branch == "int" else "BIGINT"
            value = f"(CASE WHEN {text} RLIKE {sql_str(INT_TEXT)} THEN TRY_CAST({text} AS {typ}) END)"
            return Arm(value, f"({value} IS NOT NULL)")
        if branch == "boolean":
            return Arm(f"(lower({text}) = 'true')")
    if kind == "binary" and branch == "bytes" and binary is not None:
        return Arm(binary)
    return Arm("NULL", "false", "type_mismatch")


def widen_value(value: str, branch: str, column_type: str) -> str:
    """Widen a branch value to the field's column type (floats go through text)."""
    branch_type = AVRO_TO_SPARK.get(branch, "string")
    if branch_type == column_type:
        return value
    if branch_type == "float" and column_type == "double":
        return f"CAST(CAST({value} AS STRING) AS DOUBLE)"
    return f"CAST({value} AS {column_type})"


def issue(field: str | None, kind: str | None, text: str | None, accepted: str | None,
          reason: str, fatal: str) -> str:
    """One validation issue: which field, the value's kind and text, what the
    field accepts, why (``reason``: type_mismatch, parse_error, malformed) and
    whether it rejects the record (``fatal``). ``reason`` and ``fatal`` are SQL
    expressions."""
    return (
        f"named_struct('field', {sql_str(field)}, "
        f"'kind', CAST({kind if kind is not None else 'NULL'} AS STRING), "
        f"'value', CAST({text if text is not None else 'NULL'} AS STRING), "
        f"'accepted', {sql_str(accepted)}, 'reason', {reason}, 'fatal', {fatal})"
    )


def fatal_sql(reason: str, kind: str) -> str:
    """Whether a field's issue rejects its record: false without an issue;
    otherwise true, except for a type mismatch of a kind that is dropped
    leniently (int, bigint, binary)."""
    lenient = ", ".join(sql_str(k) for k in LENIENT_KINDS)
    return (f"({reason} IS NOT NULL AND NOT ({reason} = 'type_mismatch' "
            f"AND coalesce({kind} IN ({lenient}), false)))")


def issue_sql(spec: FieldSpec, kind: str, text: str, reason: str) -> str:
    """The issue of one field, or NULL, from its staged ``reason`` (SQL)."""
    body = issue(spec.name, kind, text, ",".join(spec.accepted), reason, fatal_sql(reason, kind))
    return f"(CASE WHEN {reason} IS NOT NULL THEN {body} END)"


def conform_sql(spec: FieldSpec, kind: str, text: str, binary: str | None = None,
                kinds: tuple[str, ...] = tuple(PREFERENCE)) -> tuple[str, str]:
    """Conform one field. Returns ``(value, reason)`` as SQL expressions.

    ``value`` has the field's column type and is NULL when the field is
    missing, null, nested, dropped or rejected. ``reason`` is NULL, or why the
    value has an issue (``type_mismatch`` when no branch fits, ``parse_error``
    when text fails its parse); ``issue_sql`` turns it into the issue struct.
    ``kinds`` limits the arms to the kinds the input can produce.
    """
    column_type = spec.spark_type
    value_arms: list[tuple[str, str]] = []
    reason_arms: list[tuple[str, str]] = []
    for k in kinds:
        is_k = f"({kind} = '{k}')"
        branch = preferred_branch(k, spec)
        if branch is None:
            reason_arms.append((is_k, "'type_mismatch'"))
            continue
        arm = branch_arm(k, branch, text, binary)
        v = widen_value(arm.value, branch, column_type)
        if arm.ok is not None:
            v = f"(CASE WHEN {arm.ok} THEN {v} END)"
            cond = f"({is_k} AND NOT coalesce({arm.ok}, false))"
            reason_arms.append((cond, sql_str(arm.fail_reason)))
        value_arms.append((is_k, v))
    value = f"CAST({_case(value_arms) or 'NULL'} AS {column_type})"
    return value, _case(reason_arms) or "CAST(NULL AS STRING)"
