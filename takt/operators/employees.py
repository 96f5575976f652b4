"""Staff records: date cleaning, rejects and the typed staff dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.functions.dates import is_empty, normalize_date
from takt.operators.scans import is_eligible
from takt.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_DATE_COLUMNS


def date_texts(employees: DataFrame) -> DataFrame:
    """Every distinct non-empty date text with its date and whether it was rejected."""
    texts = None
    for c in EMPLOYEE_DATE_COLUMNS:
        part = employees.select(F.col(c).alias("raw"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(~is_empty(F.col("raw"))).distinct()
    value = normalize_date(F.col("raw"))
    return texts.select("raw", value.alias("value"), value.isNull().alias("rejected"))


def clean_dates(employees: DataFrame) -> DataFrame:
    """All 25 columns with the three dates as dates, plus ``rejected_fields``.

    Empty text is a NULL date, not a rejection.  ``rejected_fields`` names, in
    column order and comma-separated, the columns whose text was rejected.
    Dates are parsed in one projection and checked in the next, so each date's
    rule is evaluated once per row.
    """
    raw = {c: f"_raw_{c}" for c in EMPLOYEE_DATE_COLUMNS}
    parsed = employees.select(
        *[F.col(c).cast("bigint").alias(c) if c == "EmpID"
          else normalize_date(F.col(c)).alias(c) if c in raw else F.col(c)
          for c in EMPLOYEE_COLUMNS],
        *[F.col(c).alias(r) for c, r in raw.items()])
    rejected = [F.when(~is_empty(F.col(r)) & F.col(c).isNull(), F.lit(c)) for c, r in raw.items()]
    fields = F.concat_ws(",", *rejected)
    return parsed.select(*EMPLOYEE_COLUMNS, F.when(fields != "", fields).alias("rejected_fields"))


def staff_dimension(employees: DataFrame) -> DataFrame:
    """One row per employee: title, clean dates, login eligibility, still employed.

    Repeated export rows are identical, so one row per EmpID is kept with a
    partial aggregate.
    """
    first = employees.groupBy(F.col("EmpID").cast("bigint").alias("EmpID")).agg(
        *[F.first(c).alias(c) for c in ["Title", *EMPLOYEE_DATE_COLUMNS]])
    return first.select(
        "EmpID", "Title",
        *[normalize_date(F.col(c)).alias(c) for c in EMPLOYEE_DATE_COLUMNS],
        is_eligible(F.col("Title")).alias("eligible"),
        is_empty(F.col("ExitDate")).alias("active"))
