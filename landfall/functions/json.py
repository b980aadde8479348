"""JSON documents held as text, read through Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsed document is an object when its text starts with '{' after JSON whitespace.
_OBJECT_START = r"^[ \t\r\n]*\{"


# Largest document, in bytes, that fits a VARIANT value.
MAX_DOCUMENT_BYTES = 128 * 1024 * 1024


def parse_json(text: Column) -> Column:
    """VARIANT of ``text``; NULL when the text is not valid JSON (duplicate keys included).

    A document too large for a VARIANT value stops the query instead of counting as invalid.
    """
    too_large = F.raise_error(F.lit(f"JSON document of more than {MAX_DOCUMENT_BYTES} bytes"))
    return F.when(F.octet_length(text) > MAX_DOCUMENT_BYTES, too_large).otherwise(F.try_parse_json(text))


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object, else NULL."""
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(text))


def field_text(doc: Column, key: str) -> Column:
    """Text of top-level ``key`` of a VARIANT object; NULL when missing or JSON null."""
    return F.try_variant_get(doc, _path(key), "string")


def path_value(doc: Column, path: str, type_name: str) -> Column:
    """Value at a JSONPath such as ``$.a.b[0].c`` cast to ``type_name``; NULL when missing."""
    return F.try_variant_get(doc, path, type_name)


def subtree_text(doc: Column, path: str) -> Column:
    """The object, array or scalar at ``path`` written back out as JSON text."""
    return F.to_json(F.try_variant_get(doc, path, "variant"))


def array_at(doc: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when missing, null or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"
