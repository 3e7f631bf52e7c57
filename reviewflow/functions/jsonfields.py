"""Typed field access on JSON text, exact about JSON types.

Spark's variant type keeps the JSON type of every value, so a quoted "4"
and a number 4 can be told apart, which ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings accepted in quoted ratings.
_SPECIAL_TEXT = ("NaN", "Infinity")


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; null when the whole text is not one valid JSON value.

    The parser stops after the first value. So the text is read as the first of two
    elements of an array, and the second, a hash of the text, must follow it.
    """
    mark = F.xxhash64(text)
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(values, "$[1]", "bigint") == mark, F.variant_get(values, "$[0]", "variant"))


def once(**fields: Column) -> Column:
    """Columns to ``select`` that are computed once a row, whatever later steps refer to them.

    Spark moves a filter on computed columns below the step that computes them, and then
    repeats their expressions, parsing included, for every mention. It cannot do so with
    the columns of an unnested array.
    """
    return F.inline(F.array(F.struct(*(c.alias(name) for name, c in fields.items()))))


def is_object(text: Column, v: Column) -> Column:
    """True when the text parsed and its top-level value is an object."""
    return F.coalesce(v.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def _path(field: str) -> str:
    if all(part.replace("_", "").isalnum() for part in field.split(".")):
        return f"$.{field}"
    return "$['" + field.replace("'", "\\'") + "']"


def jtype(v: Column, field: str) -> Column:
    """JSON type name of a field (VOID for JSON null, null when absent)."""
    return F.schema_of_variant(F.variant_get(v, _path(field), "variant"))


def _typed(v: Column, field: str, spark_type: str) -> Column:
    return F.try_variant_get(v, _path(field), spark_type)


def get_int(v: Column, field: str) -> Column:
    """An integer JSON number as long; any other type gives null."""
    return F.when(jtype(v, field).isin(*_INT_TYPES), _typed(v, field, "bigint"))


def get_str(v: Column, field: str) -> Column:
    """A JSON string, escapes resolved; any other type gives null."""
    return F.when(jtype(v, field) == "STRING", _typed(v, field, "string"))


def get_bool(v: Column, field: str) -> Column:
    """A JSON boolean; any other type gives null."""
    return F.when(jtype(v, field) == "BOOLEAN", _typed(v, field, "boolean"))


def is_number_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def get_number(v: Column, field: str) -> Column:
    """A JSON number as double; any other type gives null."""
    return F.when(is_number_type(jtype(v, field)), _typed(v, field, "double"))


def get_number_or_numeric_text(v: Column, field: str) -> Column:
    """A JSON number, or a string holding a decimal number (or NaN/Infinity) after trimming."""
    t = jtype(v, field)
    s = F.regexp_replace(_typed(v, field, "string"), r"^\s+|\s+$", "")
    numeric_text = (t == "STRING") & (s.rlike(DECIMAL_TEXT) | s.isin(*_SPECIAL_TEXT))
    return (F.when(is_number_type(t), _typed(v, field, "double"))
            .when(numeric_text, s.try_cast("double")))


def get_int_element(v: Column, field: str, index: int) -> Column:
    """Integer element ``index`` of an array field, else null."""
    p = f"{_path(field)}[{index}]"
    t = F.schema_of_variant(F.variant_get(v, p, "variant"))
    return F.when(t.isin(*_INT_TYPES), F.try_variant_get(v, p, "bigint"))


def get_timestamp_text(v: Column, field: str) -> Column:
    """An ISO-8601 string field as a timestamp; null when absent or unparseable."""
    return get_str(v, field).try_cast("timestamp")
