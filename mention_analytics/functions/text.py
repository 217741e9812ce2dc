"""Title tokenisation used to match drug names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.split()`` treats as whitespace: tab, line
# feed, vertical tab, form feed, carriage return, U+001C to U+001F, space,
# U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000.  Java's ``\s`` misses most of them, so the class is spelt out.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"


def tokenize(text: Column) -> Column:
    """Upper-case ``text`` (full Unicode mapping, so 'ß' gives 'SS') and split it
    on runs of whitespace.  Punctuation stays on its token; empty or blank text
    gives an empty array, NULL gives NULL."""
    return F.regexp_extract_all(F.upper(text), F.lit(TOKEN_PATTERN), 0)
