-- Start, finish and work time of every element from its first two records.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber ORDER BY Timestamp, ActivityID) AS rn,
         count(*) OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber) AS n
  FROM activities)
SELECT s.WorkplaceNumber, s.OrderName, s.PositionName, s.ElementNumber, s.Timestamp AS start_ts, f.Timestamp AS finish_ts,
       (epoch_us(f.Timestamp) - epoch_us(s.Timestamp)) / 1e6 AS duration_s, s.EmpID AS operator
FROM ranked s JOIN ranked f ON s.WorkplaceNumber = f.WorkplaceNumber AND s.OrderName = f.OrderName
  AND s.PositionName = f.PositionName AND s.ElementNumber = f.ElementNumber AND s.rn = 1 AND f.rn = 2
