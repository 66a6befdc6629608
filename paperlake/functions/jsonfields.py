"""Typed access to members of JSON records held as ``VARIANT``.

A landed line is parsed once with ``try_parse_json``; every field is then
read from the variant with an explicit type test, because Spark's variant
casts are lenient (``true`` casts to 1, ``" 7"`` to 7, an object to its JSON
text), while the loader's rules are strict about what counts as a string, an
integer or an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_JSON_WS_THEN_OBJECT = r"\A[ \t\n\r]*\{"


def path(*members: str | int) -> str:
    """A variant path such as ``$['published-print']['date-parts'][0]``."""
    out = "$"
    for m in members:
        out += f"[{m}]" if isinstance(m, int) else "['" + m.replace("'", "\\'") + "']"
    return out


def parse_record(payload: Column) -> Column:
    """The payload as a variant when it is one JSON object, else null.

    A record is one RFC 8259 JSON text, JSON white space allowed around it,
    whose value is an object in which no object at any depth repeats a member
    name. ``try_parse_json`` already rejects bad syntax, a byte-order mark,
    NaN and repeated names, but stops reading after the first value, so
    trailing content is tested separately: wrapped as ``[payload]`` it must
    be a one-element array, and wrapped as ``{"k":payload}`` a one-member
    object. Trailing text can begin with ``]`` or with ``}`` but not both,
    so only a payload with nothing after its value passes both.
    """
    is_object = payload.rlike(_JSON_WS_THEN_OBJECT)
    as_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    as_member = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), payload, F.lit("}"))))
    # A failed parse is already null, so the parse appears once in the expression.
    return F.when(is_object & (as_array == 1) & (as_member == 1), F.try_parse_json(payload))


def member(v: Column, *members: str | int) -> Column:
    """The member at a path as a variant; SQL null when absent."""
    return F.try_variant_get(v, path(*members), "variant")


def json_type(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, BOOLEAN, VOID, OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A JSON string as is; any other non-null value as its JSON text."""
    return (
        F.when(v.isNull() | is_json_null(v), F.lit(None).cast("string"))
        .when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string_array(v: Column) -> Column:
    """A JSON array with its string elements kept and other elements null."""
    return F.transform(as_array(v), as_string)


def as_integer(v: Column, target: str = "bigint", signed: bool = True) -> Column:
    """A JSON integer, or a string of ASCII digits, as an integer; else null.

    With ``signed`` the string may carry a leading '+' or '-'. Values out of
    the target type's range are null.
    """
    pattern = _SIGNED_DIGITS if signed else _DIGITS
    text = F.try_variant_get(v, "$", "string")
    return _integer(v, json_type(v), text, pattern, target)


def _integer(v: Column, t: Column, text: Column, pattern: str, target: str) -> Column:
    return (
        F.when(t == "BIGINT", F.try_variant_get(v, "$", target))
        .when((t == "STRING") & text.rlike(pattern), F.try_variant_get(v, "$", target))
        .otherwise(F.lit(None).cast(target))
    )


def as_count(v: Column) -> Column:
    """A count as the loader reads it: missing or falsy is 0, bad text null.

    Absent, JSON null, the empty string, 0 and false give 0; a JSON integer
    or a signed-digit string gives its value; anything else gives null.
    """
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | is_json_null(v), F.lit(0).cast("bigint"))
        .when((t == "STRING") & (text == ""), F.lit(0).cast("bigint"))
        .when(t == "BOOLEAN", F.when(text == "false", F.lit(0).cast("bigint")))
        .otherwise(_integer(v, t, text, _SIGNED_DIGITS, "bigint"))
    )


def integer_parts(v: Column) -> Column:
    """Element 0 of a date's ``date-parts`` as ``array<int>``.

    Parts that are JSON integers or unsigned digit strings become integers,
    other parts null. Null when the value is missing or not an array.
    """
    parts = as_array(member(v, "date-parts", 0))

    def part(e: Column) -> Column:
        t = json_type(e)
        text = F.try_variant_get(e, "$", "string")
        return _integer(e, t, text, _DIGITS, "int")

    return F.transform(parts, part)
