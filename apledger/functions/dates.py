"""Date parsing for hand-typed invoice dates.

Two rules are offered:

* ``parse_flexible_date`` - the production rule.  Surrounding whitespace of any
  kind is removed; the first of four shapes that yields a real calendar date
  wins: month/day/4-digit year, month/day/2-digit year (69-99 is 19xx, 00-68 is
  20xx), 4-digit year-month-day with dashes, day/month/4-digit year.  Month and
  day have one or two digits; a day may also be a space and one digit.  Each
  shape is tried on the text and then on a copy in which every number that
  starts with ``0`` and another digit loses that one zero.
* ``parse_strict_date`` - the first of a fixed list of zero-padded patterns that
  matches the whole, untrimmed text.

Both are pure Catalyst expressions.  In the flexible rule one regular
expression finds the shape and rewrites the text as year-month-day; the cast
to a date then gives NULL for days that do not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.functions.text import WHITESPACE_CLASS

_MONTH = "(1[0-2]|0?[1-9])"
_DAY = "(?: (?=[1-9]\\b))?(3[01]|[12][0-9]|0?[1-9])"
_YEAR = "((?!0000)[0-9]{4})"

# A text with two digits for the year lacks the century, so both centuries stand before every text, and the
# pattern takes the right one from there.  In front they also keep a text of no known shape from being a date.
_CENTURIES = "1920:"
_START = f":{WHITESPACE_CLASS}*"
_SHAPES = (f"^(?:1920{_START}(?:{_MONTH}/{_DAY}/{_YEAR}|{_YEAR}-{_MONTH}-{_DAY}|{_DAY}/{_MONTH}/{_YEAR})"
           f"|(19)20{_START}{_MONTH}/{_DAY}/(69|[7-9][0-9])|19(20){_START}{_MONTH}/{_DAY}/([0-6][0-9])){WHITESPACE_CLASS}*\\z")
# Groups of shapes that don't apply are empty, so this is year-month-day for each of them.
_YEAR_MONTH_DAY = "$3$4$9$10$13$14$17-$1$5$8$11$15-$2$6$7$12$16"


def drop_leading_zero(text: Column) -> Column:
    """Remove one zero from every number that starts with 0 and another digit."""
    return F.regexp_replace(text, "\\b0([0-9])", "$1")


def calendar_date(text: Column) -> Column:
    """The date of a text in one of the shapes, with any whitespace around; NULL for other texts and days that do not exist."""
    return F.regexp_replace(F.concat(F.lit(_CENTURIES), text), _SHAPES, _YEAR_MONTH_DAY).try_cast("date")


def parse_flexible_date(c: Column) -> Column:
    """Parse a mixed-format date string; anything else gives NULL.

    The expression names its input only twice.  Spark copies it into filters
    on the date, which stay short and cheap that way.
    """
    return F.coalesce(calendar_date(c), calendar_date(drop_leading_zero(c)))


def with_parsed_dates(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add or replace date columns parsed by the flexible rule: ``{output: input}``."""
    return df.withColumns({o: parse_flexible_date(F.col(i)) for o, i in columns.items()}) if columns else df


# Pattern list of the strict rule, in the order tried, with the text shape each needs.
STRICT_PATTERNS = [
    ("MM/dd/yyyy", "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("MM/dd/yy", "^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
    ("dd/MM/yyyy", "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("yyyy/MM/dd", "^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("yyyy-MM-dd", "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
]


def parse_strict_date(c: Column) -> Column:
    """First zero-padded pattern that matches the whole untrimmed text; two-digit years are 20yy."""
    return F.coalesce(*[
        F.when(c.rlike(shape), F.try_to_date(c, pattern)) for pattern, shape in STRICT_PATTERNS
    ])


def month_key(c: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(c, "yyyy-MM")


def week_start(c: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", c).cast("date")
