"""Compare a query's rows with reference rows as multisets, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 1):.1f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{v:020d}" if isinstance(v, int) and not isinstance(v, bool) and v >= 0 else str(v)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    # Rows that differ by cents only are told apart by their exact numbers.
    return out, [v for v in row if isinstance(v, float)]


def _close(a, b, tol_abs: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(a - b) <= max(tol_abs, 1e-9 * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol_abs) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def same_rows(got: list, want: list, tol_abs: float = 1e-6) -> tuple[bool, str]:
    """True when the two row lists are equal as multisets (floats within ``tol_abs``)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, tol_abs) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""
