"""Column expressions for text: trimming, words, UTF-8 checks and line format.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits, underscore and apostrophe.
WORD_PATTERN = r"[\p{L}\p{N}_']+"

# Unicode white space at the end of a value (Java's (?U) makes \s Unicode-aware).
TRAILING_SPACE = r"(?U)\s+\z"


def rstrip_space(col: Column | str) -> Column:
    """Remove all trailing (Unicode) white space, keep everything else."""
    return F.regexp_replace(_c(col), TRAILING_SPACE, "")


def normalize_space_lower(col: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    collapsed = F.regexp_replace(_c(col), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def strip_one_cr(col: Column | str) -> Column:
    """Remove one trailing carriage return, nothing else."""
    return F.regexp_replace(_c(col), "\r\\z", "")


def is_valid_utf8(payload: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no surrogates, no overlongs)."""
    return F.call_function("is_valid_utf8", _c(payload).cast("string"))


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes already known to be valid UTF-8."""
    return _c(payload).cast("string")


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of a text in reading order; case is kept."""
    return F.regexp_extract_all(_c(text), F.lit(pattern), 0)


def word_count_line(word: Column | str, count: Column | str) -> Column:
    """Render 'word: count'."""
    return F.concat(_c(word), F.lit(": "), _c(count).cast("string"))


def format_lines(template: str, *cols: Column | str) -> Column:
    """Render columns into text with a printf-style template, e.g. '%s: %d'."""
    return F.format_string(template, *[_c(c) for c in cols])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
