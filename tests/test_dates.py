"""Date parsing against dates written out by hand."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apledger.functions.dates import parse_flexible_date, parse_strict_date, with_parsed_dates

STRICT = [("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}"), ("%m/%d/%y", r"\d{2}/\d{2}/\d{2}"),
          ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}"),
          ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")]


def strict_by_hand(text):
    if text is None:
        return None
    for fmt, shape in STRICT:
        if re.fullmatch(shape, text):
            try:
                d = dt.datetime.strptime(text, fmt).date()
            except ValueError:
                continue
            if fmt == "%m/%d/%y":
                d = d.replace(year=2000 + d.year % 100)
            return d
    return None


CASES = ["07/01/2025", "7/1/2025", "07/01/25", "7/1/25", "2025-07-01", "2025-7-1", "13/07/2025",
         "01/07/2025", "13/07/25", "2025/07/01", "07/01/68", "07/01/69", "07/01/05", "02/29/2024",
         "02/29/2025", " 07/01/2025\t", "007/001/2025", "0007/1/2025", "7/1/025", "7/ 1/2025",
         "7/1/0000", "2025-07-01 10:00", "n/a", "", None, "4/ 18/2019", "02/30/2024", " 12/31/1999",
         "12/31/99", "1/1/00", "2024-02-30", "31/12/2024", "12/12/2012", "00/10/2020", "1/1/1",
         "pending", "  ", "2025-007-01", "0/1/2025"]


def _parse(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return {r.s: r.d for r in df.select("s", fn(F.col("s")).alias("d")).collect()}


#: What each text means as a date, written out by hand.
FLEXIBLE = {
    "07/01/2025": "2025-07-01", "7/1/2025": "2025-07-01", "07/01/25": "2025-07-01", "7/1/25": "2025-07-01",
    "2025-07-01": "2025-07-01", "2025-7-1": "2025-07-01", "13/07/2025": "2025-07-13", "01/07/2025": "2025-01-07",
    "07/01/68": "2068-07-01", "07/01/69": "1969-07-01", "02/29/2024": "2024-02-29", " 07/01/2025\t": "2025-07-01",
    "31/12/2024": "2024-12-31", "12/31/99": "1999-12-31", "1/1/00": "2000-01-01",
    "13/07/25": None, "2025/07/01": None, "02/29/2025": None, "2025-07-01 10:00": None, "n/a": None, "": None,
    None: None, "02/30/2024": None, "2024-02-30": None, "pending": None, "  ": None, "00/10/2020": None}


def test_flexible_fixed_cases(spark):
    got = _parse(spark, list(FLEXIBLE), parse_flexible_date)
    assert {text: day and day.isoformat() for text, day in got.items()} == FLEXIBLE


def test_flexible_examples_from_the_rule(spark):
    got = _parse(spark, ["01/07/2025", "13/07/2025", "07/01/69", "007/001/2025", "0007/1/2025"], parse_flexible_date)
    assert got["01/07/2025"] == dt.date(2025, 1, 7)
    assert got["13/07/2025"] == dt.date(2025, 7, 13)
    assert got["07/01/69"] == dt.date(1969, 7, 1)
    assert got["007/001/2025"] == dt.date(2025, 7, 1)
    assert got["0007/1/2025"] is None


def test_only_short_years_tell_zero_padded_numbers_apart(spark):
    got = _parse(spark, ["001/02/2025", "001/2/0020", "1/2/0020", "1/ 05/2025", "1/2/025", "001/2/05", "1/2/0000", "2025-1-2T10"],
                 parse_flexible_date)
    assert {text: day and day.isoformat() for text, day in got.items()} == {
        "001/02/2025": "2025-01-02", "001/2/0020": None, "1/2/0020": "0020-01-02", "1/ 05/2025": "2025-01-05",
        "1/2/025": "2025-01-02", "001/2/05": None, "1/2/0000": None, "2025-1-2T10": None}


def test_a_filter_on_a_parsed_date_looks_at_its_text_only_a_few_times(spark):
    rows = spark.createDataFrame([("7/1/2025", "x"), (None, "y")], "day string, name string").repartition(2)
    dated = with_parsed_dates(rows, {"day": "day"}).where("day IS NOT NULL").groupBy(F.date_trunc("week", "day")).count()
    plan = dated._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_replace") + plan.count("rlike") <= 6
    assert dated.count() == 1


def test_strict_fixed_cases(spark):
    got = _parse(spark, CASES, parse_strict_date)
    for c in CASES:
        if c is not None and "0000" in c:
            continue
        assert got[c] == strict_by_hand(c), c


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(dt.date(1970, 1, 1), dt.date(2068, 12, 31)), min_size=40, max_size=40))
def test_known_dates_come_back_from_every_format(spark, days):
    written = {}
    for d in days:
        written |= {f"{d.month:02}/{d.day:02}/{d.year}": d, f"{d.month}/{d.day}/{d.year}": d, f" {d.isoformat()}": d,
                    f"{d.month}/{d.day}/{d.year % 100:02}": d}
        if d.day > 12:
            written[f"{d.day}/{d.month:02}/{d.year}"] = d
    assert _parse(spark, list(written), parse_flexible_date) == written
