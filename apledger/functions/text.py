"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace (Unicode White_Space plus
# the ASCII file/group/record/unit separators), as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


# The same characters listed out, for trim(BOTH ... FROM ...).
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(c: Column) -> Column:
    """Remove whitespace of any kind (tabs, non-breaking spaces, ...) from both ends."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def title_words(c: Column) -> Column:
    """Trim U+0020 spaces, then capitalize each space-separated word and lower the rest.

    Tabs, non-breaking spaces and inner runs of spaces are kept, so
    ``"  o'BRIEN  smith-JONES llc "`` becomes ``"O'brien  Smith-jones Llc"``.
    """
    return F.initcap(F.trim(c))


def clean_id(c: Column) -> Column:
    """Trim U+0020 spaces and upper-case an identifier."""
    return F.upper(F.trim(c))


def squash_casefold(c: Column) -> Column:
    """Collapse every run of whitespace to one space, trim the ends, then case-fold.

    Used to compare names typed by hand: case and spacing alone never differ.
    """
    squashed = F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " ")
    return F.lower(F.upper(F.trim(squashed)))


def alnum_casefold(c: Column) -> Column:
    """Case-fold and keep only Unicode letters and digits."""
    return F.lower(F.upper(F.regexp_replace(c, "[^\\p{L}\\p{Nd}]", "")))


def compact_id(c: Column) -> Column:
    """Upper-case and keep only A-Z and 0-9, so ``inv-0001`` and ``INV0001 `` agree."""
    return F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")
