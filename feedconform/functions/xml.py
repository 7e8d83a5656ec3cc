"""Reading one XML element held as text, with Spark's built-in XML support.

``from_xml`` checks that the element is well formed and decodes entities and
CDATA, trimming surrounding white space; an empty or self-closing child gives
''. It matches child names regardless of case, so the exact child names are
taken separately, in document order, with one regular expression over the
element's top-level children. The same pass keeps each child's raw content,
which tells a child holding elements (nested) from one holding text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedconform.functions.coerce import TRIM_EDGES

CORRUPT = "_corrupt_record"

# The content between the element's own start and end tags.
_INNER = r"(?s)^\s*<[^>]*>(.*)</[^>]*>\s*$"
# One top-level child: its name (group 1) and raw content (group 2), either
# self-closing or running to the matching end tag.
_CHILD = r"(?s)<([^\s/>!?]+)(?:\s[^>]*?)?(?:/>|>(.*?)</\1\s*>)"
_CDATA = r"(?s)<!\[CDATA\[.*?\]\]>"
# A comment, or a CDATA section (group 1), in which nothing is a comment.
_COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"
# The text ends with the end tag of its first element.
_WHOLE = r"(?s)\A\s*<([^\s/>!?]+)(?:[\s>].*</\1\s*>|[^>]*/>)\s*\z"


def _other_case(names: list[str]) -> str:
    """A child whose name equals one of ``names`` only when case is ignored."""
    listed = "|".join(re.escape(n) for n in names)
    return rf"(?s)<(?!(?:{listed})[\s/>])((?i:{listed}))(?=[\s/>])[^>]*?(?:/>|>.*?</\1\s*>)"


def _parse_ddl(names: list[str]) -> str:
    cols = [f"`{n}` string" for n in names]
    return ", ".join(cols + [f"`{CORRUPT}` string"])


class XmlElement:
    """Column expressions describing one XML element per row.

    ``names`` are the child names of interest; their values are text.
    """

    def __init__(self, xml: Column, names: list[str]):
        self.names = list(names)
        xml = F.when(xml.contains("<!--"), F.regexp_replace(xml, _COMMENT, "$1")).otherwise(xml)
        parsed = self._parse(xml)
        if self.names:
            # ``from_xml`` takes a name in another case for the field, so such
            # children are left out of a second reading where there are any.
            other = _other_case(self.names)
            parsed = F.when(~xml.rlike(other), parsed).when(parsed.getField(CORRUPT).isNotNull(), parsed) \
                .otherwise(self._parse(F.regexp_replace(xml, other, "")))
        self.parsed = F.when(xml.rlike(_WHOLE), parsed)
        inner = F.regexp_extract(xml, _INNER, 1)
        self.child_names = F.regexp_extract_all(inner, F.lit(_CHILD), 1)
        self.child_contents = F.regexp_extract_all(inner, F.lit(_CHILD), 2)
        self.malformed = self.parsed.isNull() | self.parsed.getField(CORRUPT).isNotNull() | xml.isNull()

    def _parse(self, xml: Column) -> Column:
        return F.from_xml(xml, _parse_ddl(self.names), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})

    def columns(self) -> list[Column]:
        """Intermediate columns to materialise once per row before use."""
        return [
            self.parsed.alias("__xml"),
            self.child_names.alias("__xml_names"),
            self.child_contents.alias("__xml_contents"),
        ]


def present(name: str) -> Column:
    return F.array_contains(F.col("__xml_names"), F.lit(name))


def raw_content(name: str) -> Column:
    pos = F.array_position(F.col("__xml_names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("__xml_contents"), pos))


def is_nested(name: str) -> Column:
    """The child holds elements (CDATA sections don't count)."""
    return F.regexp_replace(raw_content(name), _CDATA, "").contains("<")


def malformed() -> Column:
    return F.col("__xml").isNull() | F.col("__xml").getField(CORRUPT).isNotNull()


def child_text(name: str) -> Column:
    """Decoded, trimmed text of child ``name``; NULL if missing, nested or malformed."""
    value = F.col("__xml").getField(name)
    return F.when(~malformed() & present(name) & ~is_nested(name), value)


def _decoded(content: Column) -> Column:
    """The trimmed text of a child's raw content, with references and CDATA resolved."""
    wrapped = F.concat(F.lit("<r><v>"), content, F.lit("</v></r>"))
    parsed = F.from_xml(wrapped, "v string").getField("v")
    return F.when(content.rlike(r"[&<\r]"), parsed).otherwise(F.regexp_replace(content, TRIM_EDGES, ""))


def children() -> Column:
    """All direct children of a staged element in document order, whatever their names:
    ``name``, ``nested`` (it holds elements) and ``text``, NULL if nested. A malformed
    element gives NULL."""

    def child(c: Column) -> Column:
        content = F.coalesce(c["content"], F.lit(""))
        nested = F.regexp_replace(content, _CDATA, "").contains("<")
        return F.struct(c["name"].alias("name"), nested.alias("nested"), F.when(~nested, _decoded(content)).alias("text"))

    pairs = F.arrays_zip(F.col("__xml_names").alias("name"), F.col("__xml_contents").alias("content"))
    return F.when(~malformed(), F.transform(pairs, child))
