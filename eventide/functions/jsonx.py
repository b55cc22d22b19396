"""JSON and record helpers on the VARIANT type.

``try_parse_json`` gives null for text that is not exactly one JSON value,
so the kind of a value (object, string, number, ...) can be told apart
without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of the text, or null when it is not exactly one JSON value.

    The parser stops after the first value, whatever follows.  So the text is parsed as the first of two array
    elements, and the second, a hash of the text, has to be found behind it.
    """
    end = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "long") == end, F.try_variant_get(both, "$[0]", "variant"))


def is_object(text: Column) -> Column:
    """Whether a text that holds one JSON value holds an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def is_string(text: Column) -> Column:
    """Whether a text that holds one JSON value holds a string."""
    return text.rlike(r'^[ \t\r\n]*"')


def string_content(text: Column) -> Column:
    """The string that a text holds as its one JSON value, else null."""
    return F.when(is_string(text), F.try_variant_get(parse(text), "$", "string"))


def field_text(v: Column, name: str) -> Column:
    """An object's field as text; null when absent, JSON null or not an object."""
    path = "$." + name if name.isidentifier() else f"$['{name}']"
    return F.try_variant_get(v, path, "string")


def utf8(b: Column) -> Column:
    """Binary to text; bytes that are not UTF-8 become replacement characters, so no record ends a job."""
    return F.make_valid_utf8(b.cast("string"))


def header_text(headers: Column, key: str) -> Column:
    """Value of the first header with ``key``, decoded as UTF-8, or null."""
    hit = F.filter(headers, lambda h: h["key"] == F.lit(key))
    return utf8(F.try_element_at(hit, F.lit(1))["value"])


def doc_key(doc_id: Column) -> Column:
    """'A' and the id left-padded with zeros to 10 digits; longer ids are kept whole."""
    return F.format_string("A%010d", doc_id)
