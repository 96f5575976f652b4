"""Barcode parsing rules.

A scan carries ``Z``, the code, and ``ID``, the scanner.  ``Z`` is either
``order:position:element`` for an element label or ``E:employee:anything`` for
an employee badge; ``ID`` is ``workplace:scanner``.  Fields are split at every
``:`` with empty fields kept.  A number is an *integer* when, after trimming
spaces, it is a whole number (``07`` and `` 7`` are 7).  A scanner must be
exactly ``1`` to ``5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BADGE_PREFIX = "E"
SCANNERS = ["1", "2", "3", "4", "5"]


def fields(text: Column) -> Column:
    return F.split(text, ":", -1)


def field_count(text: Column) -> Column:
    return F.when(text.isNotNull(), F.size(fields(text)))


def field(text: Column, i: int) -> Column:
    """The ``i``-th field (0-based), NULL when absent."""
    return F.get(fields(text), i)


def parse_int(text: Column) -> Column:
    """The integer value of ``text`` after trimming spaces; NULL if not one."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def parse_scanner(text: Column) -> Column:
    return F.when(text.isin(SCANNERS), text.cast("int"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")
