-- Planned 2024 load (reference calendar, counted day by day) against capacity per line and week.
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
weeks AS (
  SELECT w AS week, CASE WHEN w = 1 THEN DATE '2024-01-01' ELSE DATE '2024-01-01' + CAST(7 * (w - 2) AS INTEGER) END AS ws FROM range(1, 55) t(w)
),
o AS (SELECT OrderID, ProductionLine, StartDate, EndDate, ManHoursOffer FROM production_orders
      WHERE ProductionLine IS NOT NULL AND StartDate <= EndDate),
od AS (SELECT o.OrderID, count(c.day) FILTER (WHERE c.work_ref) AS n FROM o LEFT JOIN cal c ON c.day BETWEEN o.StartDate AND o.EndDate GROUP BY o.OrderID),
pairs AS (SELECT o.*, w.week, w.ws FROM o JOIN weeks w ON o.StartDate <= w.ws + 6 AND o.EndDate >= w.ws),
shares AS (
  SELECT p.ProductionLine, p.week, p.ws, p.OrderID, any_value(p.ManHoursOffer) AS hours, any_value(od.n) AS order_days,
         count(c.day) FILTER (WHERE c.work_ref AND c.day BETWEEN p.StartDate AND p.EndDate) AS overlap_days
  FROM pairs p JOIN od USING (OrderID) LEFT JOIN cal c ON c.day BETWEEN p.ws AND p.ws + 6
  GROUP BY p.ProductionLine, p.week, p.ws, p.OrderID
),
grid AS (
  SELECT CAST(ProductionLine AS BIGINT) AS line, CAST(week AS INT) AS week,
         sum(CASE WHEN order_days > 0 THEN CAST(hours AS DOUBLE) / order_days * overlap_days END) AS total_hours
  FROM shares GROUP BY ProductionLine, week
),
cap AS (
  SELECT CAST(LineID AS BIGINT) AS line, CAST(unnest(range(1, 53)) AS INT) AS week,
         CAST(unnest([AvailableManHoursWeek1, AvailableManHoursWeek2, AvailableManHoursWeek3, AvailableManHoursWeek4, AvailableManHoursWeek5, AvailableManHoursWeek6, AvailableManHoursWeek7, AvailableManHoursWeek8, AvailableManHoursWeek9, AvailableManHoursWeek10, AvailableManHoursWeek11, AvailableManHoursWeek12, AvailableManHoursWeek13, AvailableManHoursWeek14, AvailableManHoursWeek15, AvailableManHoursWeek16, AvailableManHoursWeek17, AvailableManHoursWeek18, AvailableManHoursWeek19, AvailableManHoursWeek20, AvailableManHoursWeek21, AvailableManHoursWeek22, AvailableManHoursWeek23, AvailableManHoursWeek24, AvailableManHoursWeek25, AvailableManHoursWeek26, AvailableManHoursWeek27, AvailableManHoursWeek28, AvailableManHoursWeek29, AvailableManHoursWeek30, AvailableManHoursWeek31, AvailableManHoursWeek32, AvailableManHoursWeek33, AvailableManHoursWeek34, AvailableManHoursWeek35, AvailableManHoursWeek36, AvailableManHoursWeek37, AvailableManHoursWeek38, AvailableManHoursWeek39, AvailableManHoursWeek40, AvailableManHoursWeek41, AvailableManHoursWeek42, AvailableManHoursWeek43, AvailableManHoursWeek44, AvailableManHoursWeek45, AvailableManHoursWeek46, AvailableManHoursWeek47, AvailableManHoursWeek48, AvailableManHoursWeek49, AvailableManHoursWeek50, AvailableManHoursWeek51, AvailableManHoursWeek52]) AS FLOAT) AS available
  FROM line_capacity_wide
),
util AS (
  SELECT c.line, c.week, g.total_hours AS planned_hours, c.available,
         CASE WHEN c.available <> 0 THEN g.total_hours / CAST(c.available AS DOUBLE) END AS utilization
  FROM cap c LEFT JOIN grid g ON g.line = c.line AND g.week = c.week
)
SELECT line, week, planned_hours, available, utilization FROM util
