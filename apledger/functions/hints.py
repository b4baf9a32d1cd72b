"""Typing raw text by schema hints, keeping what does not fit.

A hinted value is trimmed of surrounding whitespace; empty gives NULL;
otherwise it must be a plain number of its type, else NULL:

* INT: optional sign and digits within 32 bits (``3.0`` does not fit);
* BIGINT: optional sign and digits within 64 bits;
* DOUBLE: optional sign, digits, optional fraction and exponent
  (``1,234.50`` and ``12.50 USD`` do not fit).

Values that were non-empty but became NULL are kept, with their original
text, in a JSON object column ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.functions.text import strip_whitespace

RESCUED = "_rescued_data"

_INTEGER_SHAPE = "^[+-]?[0-9]+$"
_DOUBLE_SHAPE = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"


# Values without whitespace around that a plain cast always takes: too few digits to overflow for whole numbers, any
# double (huge exponents give infinity).  Most values are like this, and trimming costs more than this look.
_PLAIN = {"int": "^[+-]?[0-9]{1,9}\\z", "bigint": "^[+-]?[0-9]{1,18}\\z",
          "double": "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"}

WIDTHS = ("int", "bigint", "double", "string")


def typed_value(raw: Column, type_name: str) -> Column:
    """Type one raw text value by the hint rule."""
    if type_name == "string":
        return raw
    text = strip_whitespace(raw)
    shape = _DOUBLE_SHAPE if type_name == "double" else _INTEGER_SHAPE
    return (F.when(raw.rlike(_PLAIN[type_name]), raw.cast(type_name))
            .when(text.rlike(shape), text.try_cast(type_name)))


def does_not_fit(raw: Column, typed: Column) -> Column:
    """True when a non-empty value became NULL."""
    return raw.isNotNull() & typed.isNull() & (strip_whitespace(raw) != "")


def rescued_json(pairs: list[tuple[str, Column]]) -> Column:
    """JSON object of column name -> original text for values that did not fit; NULL when none."""
    if not pairs:
        return F.lit(None).cast("string")
    doc = F.to_json(F.struct(*[F.when(bad, raw.cast("string")).alias(name) for name, raw, bad in pairs]))
    return F.when(doc != "{}", doc)


def apply_hints(df: DataFrame, types: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Type the raw string columns of ``df`` by ``types`` (column -> int/bigint/double/string).

    Columns not in ``types`` stay as they are.  Adds ``_rescued_data``.  The
    output columns are those of ``df`` in order, then ``_rescued_data``, then
    the ``keep`` columns (for example ``file_id``) moved to the end.
    """
    keep = [k for k in (keep or []) if k in df.columns]
    typed = {}
    bad = []
    for name in df.columns:
        if name in keep:
            continue
        type_name = types.get(name, "string")
        raw = F.col(name)
        if type_name != "string" and dict(df.dtypes)[name] == "string":
            value = typed_value(raw, type_name)
            typed[name] = value.alias(name)
            bad.append((name, raw, does_not_fit(raw, value)))
        else:
            typed[name] = raw.cast(type_name).alias(name) if type_name != "string" else raw
    cols = [typed[n] for n in df.columns if n not in keep]
    return df.select(*cols, rescued_json(bad).alias(RESCUED), *[F.col(k) for k in keep])


def value_width(raw: Column, least: int = 0) -> Column:
    """Place in ``WIDTHS`` of the narrowest type that holds a value, or ``least`` if that suffices; NULL for a missing or empty one."""
    text = strip_whitespace(raw)
    return (F.when(raw.rlike(_PLAIN[WIDTHS[least]]), least)
            .when(text == "", None)
            .when(text.rlike(_INTEGER_SHAPE) & text.try_cast("bigint").isNotNull(), F.when(text.try_cast("int").isNotNull(), 0).otherwise(1))
            .when(text.rlike(_DOUBLE_SHAPE), 2)
            .when(text.isNotNull(), 3))


def narrowest_type(df: DataFrame, columns: list[str], needed: dict[str, str | None] | None = None) -> dict[str, str]:
    """Narrowest of int, bigint, double and string holding every non-empty trimmed value.

    One distributed aggregate over the columns; only the per-column verdicts
    reach the driver.  A column with no value at all gets ``None`` (undecided).
    ``needed`` gives types that some of the values are known to need: text columns
    are settled by that, and in others only values that need more are looked at closely.
    """
    least = {name: WIDTHS.index(t) for name, t in (needed or {}).items() if t}
    open_ = [name for name in columns if least.get(name) != WIDTHS.index("string")]
    found = df.agg(*[F.max(value_width(F.col(name), least.get(name, 0))) for name in open_]).first() if open_ else []
    widest = least | {name: max(width, least.get(name, 0)) for name, width in zip(open_, found) if width is not None}
    return {name: WIDTHS[widest[name]] if name in widest else None for name in columns}
