"""Reference SQL (DuckDB dialect) for decoding topic bytes as UTF-8, for checking the jobs.

DuckDB refuses invalid UTF-8, so the bytes are tokenized on their hex text:
runs of well-formed sequences decode as they are, and every maximal subpart
of an ill-formed sequence becomes U+FFFD, as Unicode recommends.
"""

from __future__ import annotations

# Hex patterns of UTF-8 byte classes (Unicode Table 3-7, well-formed byte sequences).
_CONT = "[89AB][0-9A-F]"
_WELL_FORMED = (
    "(?:[0-7][0-9A-F]"
    f"|(?:C[2-9A-F]|D[0-9A-F]){_CONT}"
    f"|E0[AB][0-9A-F]{_CONT}"
    f"|E[1-9A-C]{_CONT}{_CONT}"
    f"|ED[89][0-9A-F]{_CONT}"
    f"|E[EF]{_CONT}{_CONT}"
    f"|F0[9AB][0-9A-F]{_CONT}{_CONT}"
    f"|F[1-3]{_CONT}{_CONT}{_CONT}"
    f"|F48[0-9A-F]{_CONT}{_CONT})"
)
# Truncated prefixes of well-formed sequences, longest first: each is one maximal subpart.
_PREFIXES = (
    f"F0[9AB][0-9A-F]{_CONT}|F[1-3]{_CONT}{_CONT}|F48[0-9A-F]{_CONT}"
    f"|E0[AB][0-9A-F]|E[1-9A-C]{_CONT}|ED[89][0-9A-F]|E[EF]{_CONT}"
    f"|F0[9AB][0-9A-F]|F[1-3]{_CONT}|F48[0-9A-F]"
)
_TOKEN = f"{_WELL_FORMED}+|{_PREFIXES}|[0-9A-F]{{2}}"


def utf8_text_sql(col: str) -> str:
    """SQL expression: the bytes of ``col`` as text, invalid sequences replaced by U+FFFD."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(hex({col}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_WELL_FORMED}+') THEN decode(unhex(t)) ELSE '�' END), '') END"
    )


def utf8_valid_sql(col: str) -> str:
    """SQL expression: whether the bytes of ``col`` are well-formed UTF-8."""
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE regexp_full_match(hex({col}), '{_WELL_FORMED}*') END"


# Characters whose full upper-case mapping has more than one character
# (Unicode SpecialCasing, unconditional mappings used by the data): ß, the
# Latin ligatures ﬀ ﬁ ﬂ ﬃ ﬄ ﬅ ﬆ, and ŉ.
SPECIAL_UPPER = [
    ("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"),
    ("ﬅ", "ST"), ("ﬆ", "ST"), ("ŉ", "ʼN"),
]


def upper_sql(col: str) -> str:
    """SQL expression: full upper-casing of ``col`` for the characters DuckDB maps one to one."""
    expr = col
    for src, dst in SPECIAL_UPPER:
        expr = f"replace({expr}, '{src}', '{dst}')"
    return f"upper({expr})"
