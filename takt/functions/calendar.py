"""Working-day calendar rules as Spark column expressions.

Two calendar modes exist:

``reference``  the plant's historical planning rule.  Working days are Monday to
               Friday except the eight fixed holidays of one *holiday year*
               (by default the planned year).  Easter-based holidays are listed
               by the plant but never excluded, and holidays of other years are
               not excluded either.  Week *n* follows the ``%W`` numbering of
               week *n - 1*: week 1 starts on the Monday on or before 1 January,
               week *n >= 2* on the first Monday on or after 1 January plus
               ``7 (n - 2)`` days, so in a year starting on Monday weeks 1 and 2
               coincide.
``corrected``  ISO weeks, and all ten holidays in every date's own year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE = "reference"
CORRECTED = "corrected"
MODES = (REFERENCE, CORRECTED)

# Fixed-date public holidays on the plant's list, as (month, day):
# New Year, Epiphany, Labour Day, Constitution Day, All Saints,
# Independence Day, Christmas Day, Second Day of Christmas.
# 15 August is not on the list.
FIXED_HOLIDAYS = [(1, 1), (1, 6), (5, 1), (5, 3), (11, 1), (11, 11), (12, 25), (12, 26)]

# Movable holidays on the list, in days after Easter Sunday:
# Easter Monday and Corpus Christi.
EASTER_OFFSETS = [1, 60]


def weekday(day: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.pmod(F.dayofweek(day) + 5, 7)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    y = year.cast("int")
    a = F.pmod(y, 19)
    b = F.floor(y / 100)
    c = F.pmod(y, 100)
    d = F.floor(b / 4)
    e = F.pmod(b, 4)
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, 30)
    i = F.floor(c / 4)
    k = F.pmod(c, 4)
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, 7)
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31)
    day = F.pmod(n, 31) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def python_easter(year: int) -> dt.date:
    """The same algorithm in Python, for parameters fixed on the driver."""
    a, b, c = year % 19, year // 100, year % 100
    d, e = b // 4, b % 4
    f = (b + 8) // 25
    g = (b - f + 1) // 3
    h = (19 * a + b - d - g + 15) % 30
    i, k = c // 4, c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l_) // 451
    n = h + l_ - 7 * m + 114
    return dt.date(year, n // 31, n % 31 + 1)


def fixed_holiday_dates(year: int) -> list[dt.date]:
    return [dt.date(year, m, d) for m, d in FIXED_HOLIDAYS]


def is_reference_holiday(day: Column, holiday_year: int) -> Column:
    """One of the eight fixed holidays of ``holiday_year`` only."""
    return day.isin(fixed_holiday_dates(holiday_year))


def is_corrected_holiday(day: Column) -> Column:
    """One of the ten holidays of the date's own year."""
    md = F.month(day) * 100 + F.dayofmonth(day)
    fixed = md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])
    offset = F.datediff(day, easter_sunday(F.year(day)))
    return fixed | offset.isin(EASTER_OFFSETS)


def is_working_day(day: Column, mode: str, holiday_year: int) -> Column:
    holiday = (is_reference_holiday(day, holiday_year) if mode == REFERENCE
               else is_corrected_holiday(day))
    return (weekday(day) < 5) & ~holiday


# ---------------------------------------------------------------- week numbers

def reference_week_start(year: int, week: int) -> dt.date:
    """Monday starting reference week ``week`` of ``year``."""
    jan1 = dt.date(year, 1, 1)
    wd = jan1.weekday()
    if week == 1:
        return jan1 - dt.timedelta(days=wd)
    return jan1 + dt.timedelta(days=(7 - wd) % 7 + 7 * (week - 2))


def iso_week_start(year: int, week: int) -> dt.date:
    """Monday starting ISO week ``week`` of ``year``."""
    jan4 = dt.date(year, 1, 4)
    return jan4 - dt.timedelta(days=jan4.weekday()) + dt.timedelta(weeks=week - 1)


def week_start(year: int, week: int, mode: str) -> dt.date:
    return reference_week_start(year, week) if mode == REFERENCE else iso_week_start(year, week)


def weeks_of_year(year: int, mode: str) -> list[tuple[int, dt.date]]:
    """All (week, Monday) pairs of a year.

    Reference weeks run while their Monday is on or before 31 December; ISO
    weeks while their Thursday is in the year.
    """
    last = dt.date(year, 12, 31) if mode == REFERENCE else dt.date(year, 12, 28)
    out, n = [], 1
    while True:
        start = week_start(year, n, mode)
        if start > last:
            return out
        out.append((n, start))
        n += 1
