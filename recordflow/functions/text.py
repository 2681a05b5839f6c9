"""String transforms applied to record values: upper-casing, anagram keys, traces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_text(col: Column | str) -> Column:
    """Full Unicode default upper-casing: 'ß' gives 'SS' and 'ﬁ' gives 'FI'."""
    return F.upper(_c(col))


def anagram_key(col: Column | str) -> Column:
    """The value with every U+0020 removed and its code points sorted ascending.

    Case, tabs and punctuation are kept, so 'Magic' gives 'Macgi'.  Empty and
    all-space values give ''.  Sorting the UTF-8 strings byte-wise equals
    sorting by code point.
    """
    no_spaces = F.replace(_c(col), F.lit(" "), F.lit(""))
    return F.array_join(F.array_sort(F.split(no_spaces, "")), "")


def trace_line(*cols: Column | str) -> Column:
    """The fields joined by single spaces, as a processing trace prints them."""
    return F.concat_ws(" ", *[_c(c) for c in cols])
