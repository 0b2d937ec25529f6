"""Strict reading of JSON payload text.

``try_parse_json`` alone accepts trailing junk after a complete value, so a
text counts as one valid JSON value only when it also parses wrapped as an
array element (``[text]``) and as an object member (``{"a":text}``): each
wrapper turns the other's leftover junk into a syntax error. Single quotes,
bare ``NaN``/``Infinity``, trailing commas and truncation are rejected by the
parser itself. Repeated keys keep their last value
(``spark.sql.variant.allowDuplicateKeys``, set by ``prepare_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types whose text is handed on; objects, arrays, booleans and null are not.
_SCALAR_TYPES = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def strict_json(text: Column) -> Column:
    """The parsed value (variant) when ``text`` is exactly one valid JSON value, else NULL.

    White space around the value is allowed; an empty or blank text is not valid.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    value = F.try_variant_get(as_element, "$[0]", "variant")
    return F.when(as_member.isNotNull(), value)


def is_valid_json(text: Column) -> Column:
    """True when ``text`` holds exactly one strictly valid JSON value (scalars included)."""
    return strict_json(text).isNotNull()


def json_object(text: Column) -> Column:
    """The parsed payload when ``text`` is one strictly valid JSON object, else NULL.

    A valid JSON value is an object exactly when its first non-blank character
    is '{', which is far cheaper to test than the value's type.
    """
    first = F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)
    return F.when(first == "{", strict_json(text))


def scalar_text(obj: Column, key: str) -> Column:
    """Text of a top-level string or number under ``key`` (case-sensitive).

    Strings give their text and numbers their numeric value as text; null,
    booleans, objects and arrays give NULL.
    """
    path = f"$.{key}" if key.isidentifier() else f"$['{key}']"
    raw = F.try_variant_get(obj, path, "variant")
    return F.when(
        F.schema_of_variant(raw).rlike(_SCALAR_TYPES), F.try_variant_get(raw, "$", "string")
    )
