"""Strict checks of JSON text.

Spark's parsers stop reading where a value ends and forgive some spellings, so text
after a value, single quotes or control characters go unnoticed. Here a text is JSON
only if it is one whole value by the standard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false for null.

    Text that ends early or goes on after the value breaks it as an array's only
    element or as an object's only field.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    field = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        "v string, _malformed string",
        {**STRICT, "columnNameOfCorruptRecord": "_malformed"},
    )
    return F.coalesce((F.size(element) == 1) & field["_malformed"].isNull(), F.lit(False))


def is_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return is_json(text) & text.rlike(r"^[ \t\r\n]*\{")


def has_text_field(text: Column, name: str) -> Column:
    """Whether the field ``name`` of an object is a string, whatever its other keys."""
    field = F.from_json(text, f"`{name}` variant", STRICT)[name]
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))
