"""JSON expressions over text columns, built on Spark's variant type.

Documents are parsed once with ``try_parse_json``: malformed text becomes NULL
instead of failing the job, and the variant keeps each value's JSON kind, so a
scalar can be told from an object or array at the same path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col) -> Column:
    """Variant of the JSON text, NULL when the text is NULL or not valid JSON.

    The parser stops at the end of the first value.  Text that also parses
    as the only element of an array and as the value of a member has nothing
    after that value.
    """
    value = _c(col)
    element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when((F.size(element) == 1) & member.isNotNull(), F.try_parse_json(value))


def kind(doc: Column, path: str) -> Column:
    """JSON kind at ``path`` of a parsed document: STRING, BIGINT, OBJECT<...>, ARRAY<...>, ..."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_object(doc: Column, path: str) -> Column:
    """The value at ``path`` is a JSON object."""
    return kind(doc, path).startswith("OBJECT")


def is_array(doc: Column, path: str) -> Column:
    """The value at ``path`` is a JSON array."""
    return kind(doc, path).startswith("ARRAY")


def is_scalar(doc: Column, path: str) -> Column:
    """The value at ``path`` is a string, number or boolean (not null, object or array)."""
    k = kind(doc, path)
    return k.isNotNull() & ~k.startswith("OBJECT") & ~k.startswith("ARRAY") & (k != "VOID")


def scalar_text(doc: Column, path: str) -> Column:
    """Text of the JSON scalar at ``path``; NULL for objects, arrays, JSON null or absence."""
    return F.when(is_scalar(doc, path), F.try_variant_get(doc, path, "string"))


def string_value(doc: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL for any other kind."""
    return F.when(kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def get(doc: Column, path: str, type_: str) -> Column:
    """Value at ``path`` converted to ``type_``; NULL when absent or not convertible."""
    return F.try_variant_get(doc, path, type_)
