"""The kind of each input value, as Spark column expressions.

Validation looks at a value's kind before its target type. Kinds:

* ``int``, ``long``, ``bigint`` - an integer literal within 32 bits, within 64
  bits, or beyond;
* ``double`` - a number with a point or an exponent (``float`` only from a
  typed float column);
* ``text``, ``boolean``, ``binary``;
* ``null``, ``array``, ``object`` (``nested`` for an XML child holding
  elements), and ``missing`` when the record lacks the field.

Every helper returns a pair ``(kind, text)``: the kind name and the value as
text - the literal as written for numbers, the decoded string for text,
``true``/``false`` for booleans. The coercion rules work from that pair, so a
JSON body, an XML element and a typed column all validate the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedconform.functions.coerce import sql_str

INTEGER_TEXT = r"^-?[0-9]+$"


# ---------------------------------------------------------------- JSON text


# A JSON string with its content (group 1).
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# The first number outside of strings (group 2) and all before it (group 1). Numbers
# that JSON doesn't allow, or that stand in place of a name, are not taken.
_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)")
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def json_fields(body: str) -> Column:
    """The top-level fields of a body (SQL) that is exactly one JSON object with
    unique keys, else NULL (truncated text, arrays, scalars, repeated keys, anything
    before or after the object).

    Names and strings start with the mark ``s`` and numbers with ``n``, so that numbers
    keep their text as written and a string is never taken for another kind. Use
    ``json_names``, ``kind_sql`` and ``json_text`` to read the map.

    The parser ignores what follows a value, so the body is parsed as the first of
    two fields. No name in the body can equal theirs, as it has a mark.
    """
    marked = f"regexp_replace(regexp_replace({body}, {_pattern(_STRING)}, '\"s$1\"'), {_pattern(_NUMBER)}, '$1\"n$2\"')"
    outer = (f"from_json(concat('{{\"record\":', {marked}, ',\"end\":{{}}}}'), "
             f"'map<string,map<string,string>>', {_STRICT})")
    whole = "size(o) = 2 AND o['end'] IS NOT NULL AND size(array_distinct(map_keys(o['record']))) = size(o['record'])"
    return F.expr(f"get(filter(array({outer}), o -> {whole}), 0)['record']")


def _pattern(regex: str) -> str:
    return "r'" + regex + "'"


def json_names(fields: str) -> Column:
    """Top-level names in order of appearance."""
    return F.expr(f"transform(map_keys({fields}), k -> substr(k, 2))")


def json_field_parts(fields: str, name: str) -> tuple[Column, Column]:
    """(present, marked text) of top-level field ``name`` in ``json_fields``.

    These are materialised once per row before ``kind_sql`` reads them several times.
    """
    key = sql_str("s" + name)
    return F.expr(f"map_contains_key({fields}, {key})"), F.expr(f"try_element_at({fields}, {key})")


def json_text(marked: str) -> str:
    """SQL for a value's text: a string as is, a number as written, ``true`` or ``false``;
    NULL for null, arrays and objects."""
    return (f"(CASE WHEN startswith({marked}, 's') OR startswith({marked}, 'n') THEN substr({marked}, 2) "
            f"WHEN {marked} IN ('true', 'false') THEN {marked} END)")


def json_source(marked: str) -> str:
    """SQL for a value as JSON text, without marks."""
    numbers = f"regexp_replace({marked}, {_pattern('\"n(-?[0-9][0-9.eE+-]*+)\"')}, '$1')"
    nested = f"regexp_replace({numbers}, {_pattern(_STRING.replace('\"(', '\"s(', 1))}, '\"$1\"')"
    return (f"(CASE WHEN {marked} IS NULL THEN 'null' WHEN startswith({marked}, 'n') THEN substr({marked}, 2) "
            f"WHEN startswith({marked}, 's') THEN regexp_extract(to_json(array(substr({marked}, 2))), r'(?s)^\\[(.*)\\]$', 1) "
            f"ELSE {nested} END)")


def kind_sql(present: str, marked: str) -> str:
    """Kind of a JSON value from its marked text (SQL)."""
    text = f"substr({marked}, 2)"
    return (
        f"(CASE WHEN NOT coalesce({present}, false) THEN 'missing' "
        f"WHEN {marked} IS NULL THEN 'null' "
        f"WHEN startswith({marked}, 's') THEN 'text' "
        f"WHEN startswith({marked}, '[') THEN 'array' "
        f"WHEN startswith({marked}, '{{') THEN 'object' "
        f"WHEN NOT startswith({marked}, 'n') THEN 'boolean' "
        f"WHEN {text} RLIKE {sql_str(INTEGER_TEXT)} THEN {int_size_sql(text)} "
        f"ELSE 'double' END)"
    )


def int_size_sql(text: str) -> str:
    """Size a JSON integer literal (optional ``-``, ASCII digits, no leading
    zeros): ``int``, ``long`` or ``bigint``.

    Sized by digit count, and at the boundary length by comparing the digits
    as text (equal-length digit strings order as their numbers). A failed
    cast costs an exception per value, so no cast is tried.
    """
    neg = f"startswith({text}, '-')"
    digits = f"(CASE WHEN {neg} THEN substr({text}, 2) ELSE {text} END)"

    def fits(limit: int) -> str:
        hi, lo = str(limit), str(limit + 1)
        n = len(hi)
        return (f"(length({digits}) < {n} OR (length({digits}) = {n} AND "
                f"({digits} <= '{hi}' OR ({neg} AND {digits} <= '{lo}'))))")

    return f"(CASE WHEN {fits(2**31 - 1)} THEN 'int' WHEN {fits(2**63 - 1)} THEN 'long' ELSE 'bigint' END)"


def _int_size(text: Column) -> Column:
    """Size an integer held in a typed column: ``int``, ``long`` or ``bigint``."""
    return (
        F.when(text.try_cast("int").isNotNull(), F.lit("int"))
        .when(text.try_cast("bigint").isNotNull(), F.lit("long"))
        .otherwise(F.lit("bigint"))
    )


# ---------------------------------------------------------- typed columns


def typed_kind(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Kind and text of a value held in a typed column.

    Integers are sized by value, a decimal counts as an integer at scale 0 and
    as a double otherwise, dates and timestamps count as text, and a float's
    text is its shortest decimal form (so widening to double goes through text).
    """
    null = col.isNull()
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        kind, text = F.lit("int"), col.cast("string")
    elif isinstance(dtype, T.LongType):
        text = col.cast("string")
        kind = F.when(col.between(-(2**31), 2**31 - 1), F.lit("int")).otherwise(F.lit("long"))
    elif isinstance(dtype, T.DecimalType):
        if dtype.scale == 0:
            text = col.cast("string")
            kind = _int_size(text)
        else:
            text = col.cast("double").cast("string")
            kind = F.lit("double")
    elif isinstance(dtype, T.FloatType):
        kind, text = F.lit("float"), col.cast("string")
    elif isinstance(dtype, T.DoubleType):
        kind, text = F.lit("double"), col.cast("string")
    elif isinstance(dtype, T.BooleanType):
        kind, text = F.lit("boolean"), col.cast("string")
    elif isinstance(dtype, T.BinaryType):
        kind, text = F.lit("binary"), F.hex(col)
    elif isinstance(dtype, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        kind, text = F.lit("text"), col.cast("string")
    elif isinstance(dtype, (T.ArrayType,)):
        kind, text = F.lit("array"), F.lit(None).cast("string")
    elif isinstance(dtype, (T.StructType, T.MapType)):
        kind, text = F.lit("object"), F.lit(None).cast("string")
    else:
        kind, text = F.lit("text"), col.cast("string")
    return F.when(null, F.lit("null")).otherwise(kind), F.when(~null, text)
