"""JSON expressions over text columns, evaluated inside the JVM.

Bodies are parsed with ``try_parse_json``.  Spark's parser accepts text
after a complete value (``{"a":1} xyz``), so validity also requires the
trimmed text to close the value it opens.  Key order matters for some
rules, and ``VARIANT`` objects keep keys sorted, so rules that depend on
document order work on the text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space.
JSON_WS = " \t\n\r"

# Everything before the first '[' that is not inside a string literal.  In a
# valid document the first such bracket opens the first array met by a
# depth-first walk that visits object values in document order.
_BEFORE_FIRST_ARRAY = r'^(?:[^"\[]++|"(?:[^"\\]++|\\.)*+")*+\['

_SCALAR = r"^(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)$"


def parse(col: Column) -> Column:
    """The text as a VARIANT, or null when it does not parse."""
    return F.try_parse_json(col)


def _trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(JSON_WS))


def _one_value(t: Column) -> Column:
    """True when the text stays one element inside an array: no second value, no stray bracket."""
    return F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2


def is_json(col: Column) -> Column:
    """True when the text is exactly one JSON value (false for null text)."""
    t = _trimmed(col)
    first, last = F.left(t, F.lit(1)), F.right(t, F.lit(1))
    closes = (((first == "{") & (last == "}")) | ((first == "[") & (last == "]"))
              | ((first == '"') & (last == '"') & (F.length(t) >= 2)) | t.rlike(_SCALAR))
    return F.coalesce(parse(col).isNotNull() & closes & _one_value(t), F.lit(False))


def is_json_object(col: Column) -> Column:
    """True when the text is exactly one JSON object."""
    t = _trimmed(col)
    return F.coalesce(parse(col).isNotNull() & t.startswith("{") & t.endswith("}") & _one_value(t),
                      F.lit(False))


def top_level_string(variant: Column, key: str) -> Column:
    """String value of a top-level key of a parsed object, or null.

    Other value types (numbers, objects, ...) give null.
    """
    v = F.try_variant_get(variant, f"$['{key}']", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def field_text(variant: Column, key: str) -> Column:
    """Top-level value as text: strings as decoded, others as JSON, null as null."""
    return F.try_variant_get(variant, f"$['{key}']", "string")


def first_array_text(col: Column) -> Column:
    """Text from the first array of a valid JSON document to the end, or null."""
    prefix = F.regexp_extract(col, _BEFORE_FIRST_ARRAY, 0)
    return F.when(F.length(prefix) > 0, F.substring(col, F.length(prefix), 1 << 30))


def first_array_items(col: Column) -> Column:
    """Elements of the first array as ARRAY<STRING>.

    Objects and arrays come back as JSON text with keys in document order;
    strings come back decoded; JSON null comes back as SQL null.  Null when
    the document holds no array.
    """
    return F.from_json(first_array_text(col), "array<string>")


def first_array_variants(col: Column) -> Column:
    """Elements of the first array as ARRAY<VARIANT> (for their types)."""
    return F.from_json(first_array_text(col), "array<variant>")


def is_variant_object(v: Column) -> Column:
    """True when a VARIANT value is an object.

    Casting to an empty struct succeeds only for objects and reads none of
    their fields, so the test costs the same for any object size.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def variant_kind(v: Column) -> Column:
    """JSON type name of a VARIANT value."""
    s = F.schema_of_variant(v)
    return (F.when(is_variant_object(v), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null").otherwise("number"))
