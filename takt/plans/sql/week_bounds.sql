-- Monday and Sunday of every reference and ISO week of every year the orders touch.
WITH yrs AS (
  SELECT range AS y FROM range((SELECT min(year(least(StartDate, EndDate))) FROM production_orders),
                               (SELECT max(year(greatest(StartDate, EndDate))) FROM production_orders) + 1)
),
ref AS (
  SELECT 'reference' AS mode, y, w,
         CASE WHEN w = 1 THEN make_date(y, 1, 1) - CAST(isodow(make_date(y, 1, 1)) - 1 AS INT)
              ELSE make_date(y, 1, 1) + CAST((8 - isodow(make_date(y, 1, 1))) % 7 + 7 * (w - 2) AS INT) END AS ws
  FROM yrs, range(1, 55) t(w)
),
iso AS (
  SELECT 'corrected' AS mode, y, w, make_date(y, 1, 4) - CAST(isodow(make_date(y, 1, 4)) - 1 AS INT) + CAST(7 * (w - 1) AS INT) AS ws
  FROM yrs, range(1, 55) t(w)
)
SELECT mode, CAST(y AS INT) AS year, CAST(w AS INT) AS week, CAST(ws AS DATE) AS week_start, CAST(ws + 6 AS DATE) AS week_end
FROM ref WHERE ws <= make_date(y, 12, 31)
UNION ALL
SELECT mode, CAST(y AS INT), CAST(w AS INT), CAST(ws AS DATE), CAST(ws + 6 AS DATE) FROM iso WHERE ws <= make_date(y, 12, 28)
