"""A plain-Python statement of the validation rules, for checking the Spark jobs.

It parses each record with the standard library and applies the conformance
rules value by value. It is slow and single-threaded on purpose: tests run it
over small tables and compare its verdicts and values with the Spark plans.
"""

from __future__ import annotations

import json
import math
import re
import struct
import xml.etree.ElementTree as ET

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

PREFERENCE = {
    "int": ("int", "long", "float", "double", "string"),
    "long": ("long", "int", "float", "double", "string"),
    "bigint": ("string", "double", "float"),
    "double": ("double", "float", "int", "long", "string"),
    "boolean": ("boolean", "string"),
    "text": ("string", "double", "float", "int", "long", "boolean"),
}
LENIENT = {"int", "bigint"}
FLOAT_RE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
INT_RE = re.compile(r"[+-]?[0-9]+")
BRANCH_TYPE = {"string": "string", "int": "int", "long": "bigint", "float": "float", "double": "double",
               "boolean": "boolean", "bytes": "binary", "enum": "string"}


class Malformed(Exception):
    pass


def f32(x: float) -> float:
    """Nearest 32-bit float (overflow gives infinity)."""
    if math.isnan(x) or math.isinf(x):
        return x
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.copysign(math.inf, x)


def java_double_str(x: float) -> str:
    """Java's Double.toString: plain decimal in [1e-3, 1e7), else d.dddE±n."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest(abs(x))
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp}"


def java_float_str(x: float) -> str:
    """Java's Float.toString for a 32-bit value."""
    if math.isnan(x) or math.isinf(x) or x == 0:
        return java_double_str(x)
    r = repr(float(f"{x:.9g}"))
    for p in range(1, 10):
        cand = float(f"{x:.{p}g}")
        if f32(cand) == x:
            r = repr(cand)
            break
    return java_double_str(float(r))


def _shortest(x: float) -> tuple[str, int]:
    """Shortest significant digits of x and the decimal exponent of the first."""
    m = f"{x:.17e}"
    for p in range(1, 18):
        s = f"{x:.{p - 1}e}"
        if float(s) == x:
            m = s
            break
    mant, e = m.split("e")
    return mant.replace(".", "").rstrip("0") or "0", int(e)


def widen(accepted: tuple[str, ...]) -> str:
    kinds = tuple(dict.fromkeys(accepted))
    if not kinds:
        return "string"
    if len(kinds) == 1:
        return BRANCH_TYPE.get(kinds[0], "string")
    if set(kinds) == {"int", "long"}:
        return "bigint"
    if all(k in ("int", "long", "float", "double") for k in kinds):
        return "double"
    return "string"


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        if INT_MIN <= v <= INT_MAX:
            return "int"
        if LONG_MIN <= v <= LONG_MAX:
            return "long"
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "text"
    if isinstance(v, list):
        return "array"
    return "object"


def parse_object(text: str) -> dict:
    """Exactly one JSON object with unique keys, else Malformed."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise Malformed("repeated key")
        return dict(items)

    def constant(name):
        raise Malformed(name)

    try:
        obj = json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except (ValueError, Malformed) as exc:
        raise Malformed(str(exc)) from None
    if not isinstance(obj, dict):
        raise Malformed("not an object")
    return obj


def _saturate(x: float, lo: int, hi: int):
    if math.isnan(x):
        return None
    if math.isinf(x):
        return hi if x > 0 else lo
    return max(lo, min(hi, int(x)))


def to_branch(kind: str, v, branch: str):
    """(value, ok) of one value of ``kind`` in ``branch``."""
    if kind in ("int", "long", "bigint"):
        if branch == "int":
            return (v if kind == "int" else (INT_MAX if v > 0 else INT_MIN)), True
        if branch == "long":
            return v, True
        if branch == "float":
            return f32(float(v)), True
        if branch == "double":
            return float(v), True
        return str(v), True
    if kind == "double":
        if branch == "double":
            return v, True
        if branch == "float":
            return f32(v), True
        if branch in ("int", "long"):
            lo, hi = (INT_MIN, INT_MAX) if branch == "int" else (LONG_MIN, LONG_MAX)
            r = _saturate(v, lo, hi)
            return r, r is not None
        return java_double_str(v), True
    if kind == "boolean":
        return (v if branch == "boolean" else ("true" if v else "false")), True
    if kind == "text":
        if branch == "string":
            return v, True
        if branch in ("double", "float"):
            t = v.strip("".join(chr(c) for c in range(33)))
            if not FLOAT_RE.fullmatch(t):
                return None, False
            d = float(t)
            return (d if branch == "double" else f32(d)), True
        if branch in ("int", "long"):
            lo, hi = (INT_MIN, INT_MAX) if branch == "int" else (LONG_MIN, LONG_MAX)
            if not INT_RE.fullmatch(v) or not lo <= int(v) <= hi:
                return None, False
            return int(v), True
        if branch == "boolean":
            return v.lower() == "true", True
    raise AssertionError((kind, branch))


def widen_value(value, branch: str, column_type: str):
    if value is None:
        return None
    btype = BRANCH_TYPE[branch]
    if btype == column_type:
        return value
    if column_type == "string":
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, float):
            return java_float_str(value) if btype == "float" else java_double_str(value)
        return str(value)
    if column_type == "double":
        return float(java_float_str(value)) if btype == "float" else float(value)
    if column_type == "bigint":
        return int(value)
    return value


def conform(kind: str, v, accepted: tuple[str, ...]):
    """(value, issue) where issue is None or (reason, fatal)."""
    if kind in ("null", "array", "object", "nested", "missing"):
        return None, None
    column_type = widen(accepted)
    for branch in PREFERENCE[kind]:
        if branch in accepted:
            value, ok = to_branch(kind, v, branch)
            if not ok:
                reason = "type_mismatch" if kind == "double" else "parse_error"
                return None, (reason, True)
            return widen_value(value, branch, column_type), None
    return None, ("type_mismatch", kind not in LENIENT)


def validate_object(obj: dict, fields: list[tuple[str, tuple[str, ...]]]):
    """(values, issues, valid, unmapped) of a parsed record."""
    names = [n for n, _ in fields]
    values, issues = {}, []
    for name, accepted in fields:
        kind = json_kind(obj[name]) if name in obj else "missing"
        value, issue = conform(kind, obj.get(name), accepted)
        values[name] = value
        if issue:
            issues.append((name, kind, issue[0], issue[1]))
    unmapped = [k for k in obj if k not in names]
    return values, issues, not any(i[3] for i in issues), unmapped


def validate_json_text(text: str, fields):
    try:
        obj = parse_object(text)
    except Malformed:
        return {n: None for n, _ in fields}, [(None, None, "malformed", True)], False, []
    return validate_object(obj, fields)


def xml_children(text: str):
    """Top-level children of one element as (name, value): value is the
    decoded, trimmed text, or the marker ``NESTED``. Raises Malformed."""
    try:
        root = ET.fromstring(text)
    except ET.ParseError as exc:
        raise Malformed(str(exc)) from None
    out = []
    for child in root:
        if len(child):
            out.append((child.tag, NESTED))
        else:
            out.append((child.tag, (child.text or "").strip()))
    return out


NESTED = object()


def validate_xml_text(text: str, fields):
    try:
        children = xml_children(text)
    except Malformed:
        return {n: None for n, _ in fields}, [(None, None, "malformed", True)], False, []
    found = {}
    for name, value in children:
        found.setdefault(name, value)
    names = [n for n, _ in fields]
    values, issues = {}, []
    for name, accepted in fields:
        if name not in found:
            kind, v = "missing", None
        elif found[name] is NESTED:
            kind, v = "nested", None
        else:
            kind, v = "text", found[name]
        value, issue = conform(kind, v, accepted)
        values[name] = value
        if issue:
            issues.append((name, kind, issue[0], issue[1]))
    unmapped = list(dict.fromkeys(n for n, _ in children if n not in names))
    return values, issues, not any(i[3] for i in issues), unmapped
