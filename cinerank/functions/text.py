"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from ids and genre pieces: space, tab, CR, LF.
WS = " \t\r\n"
# White space for placeholder checks also covers form feed and vertical tab.
WS_WIDE = " \t\r\n\f\u000b"


def strip_ws(col: Column, chars: str = WS) -> Column:
    """Remove leading and trailing characters in ``chars``."""
    return F.btrim(col, F.lit(chars))


def normalize_search_text(col: Column) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def split_genres(col: Column) -> Column:
    """Comma-separated genres as an array: pieces stripped, empty ones dropped."""
    pieces = F.transform(F.split(col, ","), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: p != "")
