"""Text cleaning as column expressions.

White space follows Python's ``str.isspace``: Unicode white space plus the
four information separators U+001C to U+001F. Java's plain ``\\s`` covers only
ASCII, so the class is spelled out with the Unicode flag.

HTML character references are the one step Spark has no built-in for: every
named HTML5 reference (with and without the trailing semicolon) and every
numeric one, decoded as browsers decode text. That is done by
``html.unescape`` from the Python standard library in an Arrow-batched pandas
UDF, and only values that contain ``&`` are sent to Python; all other rows
cross the boundary as nulls.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# One white-space character: Unicode white space plus U+001C..U+001F.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]"
_WS_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
_EDGES = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"
# A tag: '<', one or more characters other than '>', then '>'.
TAG = r"<[^>]+>"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python's ``str.strip``)."""
    return F.regexp_replace(col, _EDGES, "")


def collapse_ws(col: Column) -> Column:
    """Replace each run of white space with one space."""
    return F.regexp_replace(col, _WS_RUN, " ")


def split_words(col: Column) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(strip_ws(col), _WS_RUN), lambda w: F.length(w) > 0)


def _make_decoders():
    """Build the decoding UDFs from local functions.

    Local functions are shipped to Python workers by value, so the workers
    need only the standard library and pandas, not this package.
    """
    unescape = html.unescape

    def decode_values(values: pd.Series) -> pd.Series:
        return values.map(unescape, na_action="ignore")

    def decode_lists(values: pd.Series) -> pd.Series:
        return values.map(lambda items: [None if v is None else unescape(v) for v in items], na_action="ignore")

    return (
        pandas_udf(decode_values, StringType()),
        pandas_udf(decode_lists, ArrayType(StringType())),
    )


_html_unescape, _html_unescape_array = _make_decoders()


def html_unescape(col: Column) -> Column:
    """Decode HTML character references once; rows without '&' skip Python."""
    has_ref = col.contains("&")
    return F.when(has_ref, _html_unescape(F.when(has_ref, col))).otherwise(col)


def html_unescape_array(col: Column) -> Column:
    """``html_unescape`` for every element of an array of strings."""
    has_ref = F.exists(col, lambda v: v.contains("&"))
    return F.when(has_ref, _html_unescape_array(F.when(has_ref, col))).otherwise(col)


def clean_after_decoding(col: Column) -> Column:
    """Tags to spaces, white space collapsed, stripped, empty to null."""
    text = F.regexp_replace(col, TAG, " ")
    text = F.trim(collapse_ws(text))
    return F.nullif(text, F.lit(""))


def clean_text(col: Column) -> Column:
    """Decode references, turn tags into spaces, collapse white space, strip.

    Decoding happens once and before tag removal, so an escaped tag such as
    ``&lt;i&gt;`` is removed too, and ``&amp;amp;`` becomes ``&amp;``. An
    empty or null result is null.
    """
    return clean_after_decoding(html_unescape(col))
