"""Text cleaning and normalisation expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space removed by trimming: space, tab, line feed, vertical tab, form feed, carriage return.
_EDGE_WS = r"^\s+|\s+$"
# White space collapsed in normalised text: ASCII white space, no-break space,
# Unicode space separators, line and paragraph separators, zero-width spaces and joiners, BOM.
_TEXT_WS = r"[\s\u00A0\u1680\u2000-\u200D\u2028\u2029\u202F\u205F\u2060\u3000\uFEFF]+"
_TAG = r"<[^>]*>"
_TOKEN = r"[\p{L}\p{N}]+"


def trim_ws(col: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def clean_line(col: Column) -> Column:
    """Drop one leading byte-order mark and all trailing white space, including CR."""
    return F.regexp_replace(F.regexp_replace(col, r"^\uFEFF", ""), r"\s+$", "")


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it)."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


@F.pandas_udf(StringType())
def fold_key(s: pd.Series) -> pd.Series:
    """Matching key: trimmed, NFC-composed and case-folded text."""
    def key(x):
        if not isinstance(x, str):
            return None
        return unicodedata.normalize("NFC", x.strip()).casefold()
    return s.map(key)


def norm_text(col: Column) -> Column:
    """Search form of a review text.

    NFC, lower case, '&amp;' to '&', tags to a space, every white-space run
    (including no-break and zero-width spaces) to one space, then trimmed.
    Null stays null; blank text gives ''.
    """
    t = F.lower(nfc(col))
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    t = F.regexp_replace(t, _TAG, " ")
    t = F.regexp_replace(t, _TEXT_WS, " ")
    return F.btrim(t, F.lit(" "))


def word_count(norm: Column) -> Column:
    """Number of space-separated tokens of a normalised text (0 for '' or null)."""
    return F.when(norm.isNull() | (norm == ""), F.lit(0)).otherwise(F.size(F.split(norm, " "))).cast("int")


def word_tokens(norm: Column) -> Column:
    """Maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(norm, F.lit(_TOKEN), F.lit(0))


def token_times(tokens: Column) -> Column:
    """(token, times) for each different token of an array, in order.

    Counting inside the row needs no memory for tokens of other rows.
    """
    # The element of an array of one is computed once, however often the step refers to it.
    def given(value: Column, step) -> Column:
        return F.get(F.transform(F.array(value), step), F.lit(0))

    def counted(ordered: Column) -> Column:
        size = F.size(ordered)
        ends = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
                        lambda i: (i == size) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return given(ends, lambda found: F.transform(found, lambda end, i: F.struct(
            F.get(ordered, end - 1).alias("token"), (end - F.coalesce(F.get(found, i - 1), F.lit(0))).cast("bigint").alias("times"))))

    return given(F.sort_array(tokens), counted)
