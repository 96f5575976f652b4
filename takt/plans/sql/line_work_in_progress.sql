-- Elements open at the end of each day with a start or finish, per line.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber ORDER BY Timestamp, ActivityID) AS rn
  FROM activities),
e AS (
  SELECT s.WorkplaceNumber, CAST(timezone('UTC', s.Timestamp) AS DATE) AS start_day,
         CAST(timezone('UTC', f.Timestamp) AS DATE) AS finish_day
  FROM ranked s LEFT JOIN ranked f ON s.WorkplaceNumber = f.WorkplaceNumber AND s.OrderName = f.OrderName
    AND s.PositionName = f.PositionName AND s.ElementNumber = f.ElementNumber AND f.rn = 2
  WHERE s.rn = 1
),
el AS (SELECT w.LineID, e.start_day, e.finish_day FROM e LEFT JOIN workplaces w ON w.WorkplaceID = e.WorkplaceNumber),
days AS (
  SELECT LineID, start_day AS day FROM el UNION SELECT LineID, finish_day FROM el WHERE finish_day IS NOT NULL
)
SELECT d.LineID, d.day,
  (SELECT count(*) FROM el WHERE el.LineID IS NOT DISTINCT FROM d.LineID AND el.start_day = d.day) AS started,
  (SELECT count(*) FROM el WHERE el.LineID IS NOT DISTINCT FROM d.LineID AND el.finish_day = d.day) AS finished,
  (SELECT count(*) FROM el WHERE el.LineID IS NOT DISTINCT FROM d.LineID AND el.start_day <= d.day
     AND (el.finish_day IS NULL OR el.finish_day > d.day)) AS open_elements
FROM days d
