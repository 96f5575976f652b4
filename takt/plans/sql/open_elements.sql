-- Elements with exactly one stored record, with the line of their workplace.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber ORDER BY Timestamp, ActivityID) AS rn,
         count(*) OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber) AS n
  FROM activities)
SELECT r.WorkplaceNumber, r.OrderName, r.PositionName, r.ElementNumber, r.Timestamp AS start_ts, r.EmpID AS operator, w.LineID
FROM ranked r LEFT JOIN workplaces w ON w.WorkplaceID = r.WorkplaceNumber WHERE r.n = 1
