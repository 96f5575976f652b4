-- Load of line 1 in ISO week 10 of 2024 (4-10 Mar), corrected calendar, counted day by day.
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
matched AS (
  SELECT OrderID, StartDate, EndDate, ManHoursOffer FROM production_orders
  WHERE ProductionLine = 1 AND StartDate <= DATE '2024-03-10' AND EndDate >= DATE '2024-03-04'
),
counts AS (
  SELECT m.OrderID, any_value(m.ManHoursOffer) AS hours,
         count(c.day) FILTER (WHERE c.work_cor) AS order_days,
         count(c.day) FILTER (WHERE c.work_cor AND c.day BETWEEN DATE '2024-03-04' AND DATE '2024-03-10') AS overlap_days
  FROM matched m LEFT JOIN cal c ON c.day BETWEEN m.StartDate AND m.EndDate
  GROUP BY m.OrderID
)
SELECT CAST(1 AS BIGINT) AS line, 2024 AS year, 10 AS week,
       (SELECT sum(CASE WHEN order_days > 0 THEN CAST(hours AS DOUBLE) / order_days * overlap_days END) FROM counts) AS total_hours
