"""Text rules, matching Python's notion of whitespace.

Python's ``str.split()`` and ``str.strip()`` treat 29 code points as
whitespace, more than regex ``\\s`` and far more than SQL ``trim``. The
warehouse counts words and cleans feed text by that definition, so it is
spelled out here as a Java regex character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.isspace() accepts: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. (U+200B, zero-width space, is not among them.)
WS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_CLASS = f"[{WS}]"
WORD = f"[^{WS}]+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip``)."""
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def word_count(c: Column) -> Column:
    """Maximal runs of non-whitespace code points; NULL or blank gives 0."""
    return F.regexp_count(F.coalesce(c, F.lit("")), F.lit(WORD)).cast("int")


def content_length(c: Column) -> Column:
    """Length in code points; NULL gives 0."""
    return F.length(F.coalesce(c, F.lit(""))).cast("int")


def clean_text(c: Column, max_len: int | None = None) -> Column:
    """Strip, cut to ``max_len`` code points, and turn empty into NULL."""
    s = strip_ws(c.cast("string"))
    if max_len:
        s = F.substring(s, 1, max_len)
    return F.nullif(s, F.lit(""))


def lower_words(c: Column) -> Column:
    """Lower-case and split on whitespace runs, dropping empty pieces."""
    return F.filter(
        F.split(F.lower(strip_ws(F.coalesce(c, F.lit("")))), f"{WS_CLASS}+"),
        lambda w: w != "",
    )
