-- Load of line 1 in reference week 10 of 2024 (26 Feb - 3 Mar), counted day by day.
-- Reference calendar: Monday-Friday less the eight fixed holidays of 2024.
WITH holidays(d) AS (
  VALUES (DATE '2024-01-01'), (DATE '2024-01-06'), (DATE '2024-05-01'), (DATE '2024-05-03'),
         (DATE '2024-11-01'), (DATE '2024-11-11'), (DATE '2024-12-25'), (DATE '2024-12-26')
),
matched AS (
  SELECT OrderID, StartDate, EndDate, ManHoursOffer FROM production_orders
  WHERE ProductionLine = 1 AND StartDate <= DATE '2024-03-03' AND EndDate >= DATE '2024-02-26'
),
days AS (
  SELECT m.OrderID, CAST(g.d AS DATE) AS d
  FROM matched m, generate_series(CAST(m.StartDate AS TIMESTAMP), CAST(m.EndDate AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
working AS (
  SELECT OrderID, d FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM holidays)
),
counts AS (
  SELECT m.OrderID, m.ManHoursOffer,
         (SELECT count(*) FROM working w WHERE w.OrderID = m.OrderID) AS order_days,
         (SELECT count(*) FROM working w WHERE w.OrderID = m.OrderID
            AND w.d BETWEEN DATE '2024-02-26' AND DATE '2024-03-03') AS overlap_days
  FROM matched m
)
SELECT CAST(1 AS BIGINT) AS line, 2024 AS year, 10 AS week,
       (SELECT sum(CASE WHEN order_days > 0 THEN CAST(ManHoursOffer AS DOUBLE) / order_days * overlap_days END)
        FROM counts) AS total_hours
