"""UTF-8 conversions between the raw byte columns of a topic and strings.

Record keys and values arrive as bytes.  Decoding never fails: every invalid
sequence becomes U+FFFD (maximal subparts, as the Unicode standard and
Python's ``errors="replace"`` do), so one bad record cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Bytes to string, replacing each invalid sequence with U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8, false when not, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def encode_utf8(col: Column | str) -> Column:
    """String to its UTF-8 bytes; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")
