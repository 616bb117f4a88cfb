"""Date parsing for report dates such as 17-MAR-26, 17-March-26 or 2026-03-17."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rockledger.functions.text import col_, strip_ws


def _century_fix(d: Column) -> Column:
    # Two-digit years 69-99 belong to the 1900s (the POSIX %y rule); Spark's
    # yy puts them in 2069-2099.
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def parse_day_mon_yy(c) -> Column:
    """dd-MON-yy with a three-letter month, any case; NULL if not a real date."""
    s = strip_ws(col_(c))
    return _century_fix(F.try_to_date(s, "d-MMM-yy"))


def parse_report_date(c) -> Column:
    """dd-MON-yy, dd-Month-yy or yyyy-mm-dd, tried in that order; else NULL."""
    s = strip_ws(col_(c))
    short = F.when(s.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{1,2}$"), F.try_to_date(s, "d-MMM-yy"))
    long_ = F.when(s.rlike(r"^[0-9]{1,2}-[A-Za-z]+-[0-9]{1,2}$"), F.try_to_date(s, "d-MMMM-yy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))
    return F.coalesce(_century_fix(short), _century_fix(long_), iso)


def parse_iso_date(c) -> Column:
    """yyyy-mm-dd text to a date; empty, other forms and impossible dates give NULL."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def date_key(c, start: str, end: str) -> Column:
    """yyyymmdd integer key of a date inside [start, end], else NULL."""
    d = col_(c)
    inside = (d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.when(inside, key.cast("bigint"))
