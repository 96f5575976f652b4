"""Staff date text rule, on the plant's own examples and odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from takt.functions.dates import normalize_date
from takt.operators.employees import clean_dates
from takt.schemas import EMPLOYEE_COLUMNS

CASES = {
    "20-Sep-19": dt.date(2019, 9, 20), "03.mar.21": dt.date(2021, 3, 3),
    "07.10.1969": dt.date(1969, 10, 7), "5-Jan-69": dt.date(2069, 1, 5),
    "05.03.21": dt.date(2021, 3, 5), "29-Feb-24": dt.date(2024, 2, 29),
    "31-Feb-20": None, "2019-09-20": None, "07/10/1969": None, "5-JAN-19": None,
    " 5-Jan-19 ": None, "2019": None, "": None, "1-1": None, "1-1-1-1": None,
    "x-1-2020": None, "99999999999-1-2020": None,
}


def test_examples(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "raw string")
    got = {r.raw: r.v for r in df.select("raw", normalize_date(F.col("raw")).alias("v")).collect()}
    assert got == CASES


def test_clean_dates_names_rejected_columns(spark):
    row = {c: "" for c in EMPLOYEE_COLUMNS}
    row.update(EmpID="7", StartDate="31-Feb-20", ExitDate="", DOB="5-JAN-19", Title="x")
    ok = dict(row, EmpID="8", StartDate="20-Sep-19", DOB="07.10.1969")
    df = spark.createDataFrame([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in (row, ok)],
                               ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS))
    got = {r.EmpID: r for r in clean_dates(df).collect()}
    assert got[7].rejected_fields == "StartDate,DOB" and got[7].ExitDate is None
    assert got[8].rejected_fields is None and got[8].DOB == dt.date(1969, 10, 7)


def test_digits_only_and_whole_dates(spark):
    from pyspark.sql import functions as F

    from takt.functions.codes import parse_int
    from takt.functions.dates import normalize_date
    from takt.functions.sql import register_working_days

    rows = spark.createDataFrame([("5-1-2019\n", "7\n"), ("5-1-2019", " 7 ")], "day string, number string")
    found = rows.select(normalize_date(F.col("day")), parse_int(F.col("number"))).collect()
    assert [r[0] is None for r in found] == [True, False] and [r[1] for r in found] == [None, 7]
    name = register_working_days(spark)
    days = spark.sql(f"SELECT {name}('2024', '2024-03-01'), {name}('2024-02-26', '2024-03-01'), {name}('2024-02-26\n', '2024-03-01')")
    assert tuple(days.first()) == (None, 5, None)
