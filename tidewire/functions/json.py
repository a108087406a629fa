"""JSON helpers over Spark's VARIANT type.

Lines are parsed once with ``try_parse_json`` (an object with a repeated key
counts as unparsable), then inspected with typed ``try_variant_get`` casts so
that JSON null, a missing key and a wrong type stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands after a landed value while it is parsed; no landed text holds it.
END_MARK = "end-of-landed-value-5b1f0c9a7e"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def as_object(v: Column) -> Column:
    """The variant as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_json_integer(v: Column) -> Column:
    return F.coalesce(variant_type(v).isin(*INTEGER_TYPES), F.lit(False))


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_json_string(v), F.variant_get(v, "$", "string"))


def text_value(v: Column) -> Column:
    """Any scalar rendered as text (numbers as written); JSON null gives null."""
    return F.try_variant_get(v, "$", "string")


def integer_value(v: Column) -> Column:
    """The value when it is a JSON integer, else null."""
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def json_quote(text: Column) -> Column:
    """A string as a JSON string literal (null gives the literal ``null``)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]\z", 1)


def object_to_json(keys: Column, json_values: Column) -> Column:
    """Assemble a JSON object text from key names and already-serialised values."""
    pairs = F.zip_with(keys, json_values, lambda k, v: F.concat(json_quote(k), F.lit(":"), v))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def parse_single_value(text: Column) -> Column:
    """The text as VARIANT when it is exactly one JSON value, else null.

    The parser stops after the first value and ignores what follows, so the
    text is parsed in an array before an end mark: trailing content or a second
    value breaks the array, changes its length or closes it before the mark.
    """
    mark = F.lit(f'"{END_MARK}"')
    wrapped = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))))
    single = (F.size(wrapped) == 2) & (F.to_json(F.get(wrapped, 1)) == mark)
    return F.when(single, F.get(wrapped, 0))
