"""Reading and writing JSON message text.

Messages are parsed once into Spark's VARIANT type; field kinds come from
``schema_of_variant`` so that a quoted number can be told from a number and
an explicit null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+$"
_NUMERIC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """The message as VARIANT, or null when it is not one valid JSON value and nothing else.

    The parser stops after the first value. So the text is put into an array before a
    last element, which must come right after it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = F.try_variant_get(wrapped, "$[1]", "string") == F.lit("end")
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return parsed.isNotNull() & text.rlike(r"^[\s]*\{")


def field(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path`` ('$.a.b'); null when the path is missing."""
    return F.try_variant_get(parsed, path, "variant")


def kind(value: Column) -> Column:
    """Kind of a VARIANT value: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'VOID' (JSON null), 'OBJECT<..>'..."""
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """The text of a JSON string, or the JSON text of any other value."""
    return F.try_variant_get(value, "$", "string")


def string_field(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(value) == F.lit("STRING"), as_text(value))


def is_object(value: Column) -> Column:
    """The value is a JSON object, an empty one included; false if there is none."""
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def exact_text(value: Column) -> Column:
    """The text of a JSON string or integer; anything else is null."""
    k = kind(value)
    return F.when((k == F.lit("STRING")) | k.isin(*_INTEGER_KINDS) | k.rlike(r"^DECIMAL\([0-9]+,0\)$"), as_text(value))


def whole_number(value: Column) -> Column:
    """A JSON integer or a string of digits as bigint; anything else is null."""
    k = kind(value)
    text = as_text(value)
    return (
        F.when(k.isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
        .when((k == F.lit("STRING")) & text.rlike(_DIGITS), text.try_cast("bigint"))
    )


def decimal_amount(value: Column, precision: int = 16, scale: int = 2) -> Column:
    """A JSON number or numeric string, rounded half up to ``scale`` places."""
    k = kind(value)
    text = as_text(value)
    numeric = (
        k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    ) | ((k == F.lit("STRING")) & text.rlike(_NUMERIC))
    exact = F.trim(text).try_cast("decimal(38,10)")
    return F.when(numeric, F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def value_text(value: Column) -> Column:
    """Text of a present value (strings unquoted); null for missing or JSON null."""
    return as_text(value)


def text_at(parsed: Column, path: str) -> Column:
    """Text of the value at ``path``; null when missing or JSON null."""
    return F.try_variant_get(parsed, path, "string")


# Layout of times in published messages: UTC 'yyyy-MM-dd HH:mm:ss'.
MESSAGE_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}


def to_message(*cols) -> Column:
    """Serialise columns as one JSON object; null columns are left out, times in UTC text."""
    return F.to_json(F.struct(*cols), MESSAGE_OPTIONS)
