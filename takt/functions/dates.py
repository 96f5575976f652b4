"""Day-month-year date text from the staff export, turned into dates.

Rule: replace the month names ``Jan`` to ``Dec`` (capitalised, case-sensitive)
and ``mar`` by ``01`` to ``12``, read ``.`` as ``-``, and split at ``-``.  The
text is a date only with exactly three fields of digits: day, month, year.  A
year of exactly two digits means 2000 plus it (births included); other years
are taken as written.  The date must exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names the staff export uses, with their numbers, in the order they are
# replaced; lower-case "mar" also occurs and means March.
MONTH_NAMES = [
    ("Jan", "01"), ("Feb", "02"), ("mar", "03"), ("Mar", "03"), ("Apr", "04"),
    ("May", "05"), ("Jun", "06"), ("Jul", "07"), ("Aug", "08"), ("Sep", "09"),
    ("Oct", "10"), ("Nov", "11"), ("Dec", "12"),
]


def normalize_date(text: Column) -> Column:
    """The date of day-month-year ``text``; NULL when it is not a real date."""
    t = text
    for name, number in MONTH_NAMES:
        t = F.replace(t, F.lit(name), F.lit(number))
    parts = F.split(F.translate(t, ".", "-"), "-", -1)
    day, month, year = (F.get(parts, i) for i in range(3))
    digits = _all_digits
    well_formed = (F.size(parts) == 3) & digits(day) & digits(month) & digits(year)
    y = F.when(F.length(year) == 2, F.lit(2000) + year.try_cast("int")).otherwise(year.try_cast("int"))
    m = month.try_cast("int")
    d = day.try_cast("int")
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    iso = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(well_formed & in_range, iso.try_cast("date"))


def is_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def _all_digits(c: Column) -> Column:
    return c.rlike(r"\A[0-9]+\z")
