"""Calendar arithmetic as native Spark column expressions.

Warehouse SQL counts *boundaries crossed* when it takes a difference in
years, months, weeks or hours (10:35 to 15:30 is five hour boundaries),
while Spark's ``timestampdiff`` counts whole elapsed units. Every helper
here spells the boundary count out from calendar fields so the result is
exact and stays inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of a Sunday-started and of a Monday-started week, used as the
# origin when counting week boundaries.
SUNDAY_WEEK_ORIGIN = dt.date(1970, 1, 4)
MONDAY_WEEK_ORIGIN = dt.date(1970, 1, 5)

# Day numbering conventions: "sunday_one" numbers Sunday 1 .. Saturday 7 with
# Sunday-started weeks (Spark's dayofweek); "sunday_zero" numbers Sunday 0 ..
# Saturday 6 with Monday-started weeks.
WEEK_CONVENTIONS = ("sunday_one", "sunday_zero")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a date by whole months, clamping to the last day of the month.

    Matches Spark's ``add_months`` (which no longer snaps month-ends to
    month-ends) so cut-offs can be computed once on the driver and pushed
    down to the scan as literals.
    """
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def midnight(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal at 00:00 of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that is independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed: 12 * (year difference) + month difference."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed: 24 * (days between the dates) + hour difference."""
    s, e = _col(start), _col(end)
    return F.datediff(F.to_date(e), F.to_date(s)) * 24 + (F.hour(e) - F.hour(s))


def _weeks_index(day: Column, origin: dt.date) -> Column:
    return F.floor(F.datediff(day, F.lit(origin)) / F.lit(7))


def weeks_crossed(start: Column | str, end: Column | str, convention: str = "sunday_one") -> Column:
    """Week boundaries crossed, with weeks starting on Sunday (or Monday)."""
    _check_convention(convention)
    origin = SUNDAY_WEEK_ORIGIN if convention == "sunday_one" else MONDAY_WEEK_ORIGIN
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    return (_weeks_index(e, origin) - _weeks_index(s, origin)).cast("int")


def day_number(day: Column | str, convention: str = "sunday_one") -> Column:
    """Day-of-week number: 1 = Sunday .. 7 = Saturday, or 0 = Sunday .. 6."""
    _check_convention(convention)
    n = F.dayofweek(_col(day))
    return n if convention == "sunday_one" else n - 1


def business_days(start: Column | str, end: Column | str, convention: str = "sunday_one") -> Column:
    """Weekdays between two dates with no holiday calendar.

    days - 2 * week boundaries - [start is day 1] - [end is day 7]. Under the
    default convention this is the number of weekdays in the closed range
    minus one, so a Sunday-to-Sunday span can give -1, as the macro it
    re-expresses does.
    """
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    days = F.datediff(e, s)
    starts_on_one = F.when(day_number(s, convention) == 1, 1).otherwise(0)
    ends_on_seven = F.when(day_number(e, convention) == 7, 1).otherwise(0)
    return (days - weeks_crossed(s, e, convention) * 2 - starts_on_one - ends_on_seven).cast("int")


def is_weekend_day(ts: Column | str, convention: str = "sunday_one") -> Column:
    """Day number 1 or 7 is a weekend (Sunday and Saturday by default)."""
    return day_number(ts, convention).isin(1, 7)


def _check_convention(convention: str) -> None:
    if convention not in WEEK_CONVENTIONS:
        raise ValueError(f"week convention must be one of {WEEK_CONVENTIONS}, got {convention!r}")


def on_or_after(columns, ts: str, day: dt.date) -> Column:
    """``ts >= day 00:00``, plus the same bound on stored partition columns.

    When the frame carries the fact's ``transaction_year``/``transaction_month``
    or the staged table's ``event_month`` partition columns, the bound is
    repeated on them so that Spark prunes whole partitions of a stored table.
    On a computed frame the extra terms are redundant and harmless.
    """
    cond = F.col(ts) >= midnight(day)
    present = set(columns)
    if {"transaction_year", "transaction_month"} <= present:
        year, month = F.col("transaction_year"), F.col("transaction_month")
        cond = cond & ((year > day.year) | ((year == day.year) & (month >= day.month)))
    if "event_month" in present:
        cond = cond & (F.col("event_month") >= F.lit(month_start(day)))
    return cond
