-- Day calendar over the years of the orders, flags and running working-day counts.
WITH yrs AS (
  SELECT range AS y FROM range(
    least(2024, (SELECT min(year(least(StartDate, EndDate))) FROM production_orders)),
    greatest(2025, (SELECT max(year(greatest(StartDate, EndDate))) FROM production_orders)) + 1)
),
easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INT), CAST((h + l - 7 * m + 114) % 31 + 1 AS INT)) AS e
  FROM (SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m FROM (
    SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM (
      SELECT y, y % 19 AS a, (19 * (y % 19) + y // 100 - (y // 100) // 4 - (y // 100 - (y // 100 + 8) // 25 + 1) // 3 + 15) % 30 AS h,
             (y // 100) % 4 AS e, (y % 100) // 4 AS i, (y % 100) % 4 AS k FROM yrs)))
),
days AS (
  SELECT CAST(d AS DATE) AS day FROM yrs, generate_series(make_date(y, 1, 1)::TIMESTAMP, make_date(y, 12, 31)::TIMESTAMP, INTERVAL 1 DAY) g(d)
),
cal AS (
  SELECT day,
    isodow(day) <= 5 AND NOT (year(day) = 2024 AND (month(day) * 100 + day(day)) IN (101, 106, 501, 503, 1101, 1111, 1225, 1226)) AS work_ref,
    isodow(day) <= 5 AND NOT ((month(day) * 100 + day(day)) IN (101, 106, 501, 503, 1101, 1111, 1225, 1226)
      OR day IN (SELECT e + 1 FROM easter) OR day IN (SELECT e + 60 FROM easter)) AS work_cor
  FROM days
),
span AS (SELECT make_date(CAST(min(year(least(StartDate, EndDate))) AS INT), 1, 1) AS lo,
                make_date(CAST(max(year(greatest(StartDate, EndDate))) AS INT), 12, 31) AS hi FROM production_orders),
d AS (SELECT c.* FROM cal c, span WHERE c.day BETWEEN span.lo AND span.hi)
SELECT day, CAST(isodow(day) - 1 AS INT) AS weekday,
  (year(day) = 2024 AND (month(day) * 100 + day(day)) IN (101, 106, 501, 503, 1101, 1111, 1225, 1226)) AS holiday_reference,
  ((month(day) * 100 + day(day)) IN (101, 106, 501, 503, 1101, 1111, 1225, 1226)
    OR day IN (SELECT e + 1 FROM easter) OR day IN (SELECT e + 60 FROM easter)) AS holiday_corrected,
  work_ref AS working_reference, work_cor AS working_corrected,
  CAST(sum(CAST(work_ref AS INT)) OVER (ORDER BY day) AS INT) AS through_reference,
  CAST(sum(CAST(work_cor AS INT)) OVER (ORDER BY day) AS INT) AS through_corrected
FROM d
