"""SQL functions registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from takt.functions.calendar import fixed_holiday_dates

# A Monday, used as the origin of the closed-form weekday count.
_MONDAY = "DATE'1970-01-05'"


def _weekdays_before(day: str) -> str:
    """Weekdays in [origin Monday, day): 5 per whole week plus the partial week."""
    n = f"datediff({day}, {_MONDAY})"
    return f"(5 * floor({n} / 7) + least(pmod({n}, 7), 5))"


def working_days_sql(holiday_year: int) -> str:
    """Body of the reference working-day count over two 'YYYY-MM-DD' texts.

    Monday-Friday dates of the closed range, less the fixed holidays of
    ``holiday_year`` that fall on a weekday inside it.  0 when reversed, NULL
    when either text is NULL or not a date.  Pure SQL: Catalyst inlines it.
    """
    s, e = (f"CASE WHEN length({t}) = 10 AND {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
            f"THEN try_cast({t} AS DATE) END" for t in ("start_text", "end_text"))
    s, e = f"({s})", f"({e})"
    holidays = " + ".join(
        f"CASE WHEN DATE'{h.isoformat()}' BETWEEN {s} AND {e} "
        f"AND weekday(DATE'{h.isoformat()}') < 5 THEN 1 ELSE 0 END"
        for h in fixed_holiday_dates(holiday_year))
    weekdays = f"({_weekdays_before(f'date_add({e}, 1)')} - {_weekdays_before(s)})"
    return (f"CASE WHEN {s} IS NULL OR {e} IS NULL THEN NULL "
            f"WHEN {s} > {e} THEN 0 "
            f"ELSE CAST({weekdays} - ({holidays}) AS INT) END")


def register_working_days(spark: SparkSession, holiday_year: int = 2024,
                          name: str = "working_days") -> str:
    """Register ``name(start_text STRING, end_text STRING) RETURNS INT``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_text STRING, end_text STRING) "
        f"RETURNS INT RETURN {working_days_sql(holiday_year)}")
    return name
