-- Real hours per line and ISO week (of the UTC finish day) beside the available hours.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY WorkplaceNumber, OrderName, PositionName, ElementNumber ORDER BY Timestamp, ActivityID) AS rn
  FROM activities),
d AS (
  SELECT s.WorkplaceNumber, (epoch_us(f.Timestamp) - epoch_us(s.Timestamp)) / 1e6 AS duration_s,
         CAST(timezone('UTC', f.Timestamp) AS DATE) AS finish_day
  FROM ranked s JOIN ranked f ON s.WorkplaceNumber = f.WorkplaceNumber AND s.OrderName = f.OrderName
    AND s.PositionName = f.PositionName AND s.ElementNumber = f.ElementNumber AND s.rn = 1 AND f.rn = 2
),
real AS (
  SELECT w.LineID, CAST(weekofyear(d.finish_day) AS INT) AS Week, sum(d.duration_s / 3600.0) AS hours
  FROM d JOIN workplaces w ON w.WorkplaceID = d.WorkplaceNumber WHERE w.LineID IS NOT NULL
  GROUP BY w.LineID, weekofyear(d.finish_day)
),
cap AS (
  SELECT CAST(LineID AS BIGINT) AS LineID, CAST(unnest(range(1, 53)) AS INT) AS Week,
         CAST(unnest([AvailableManHoursWeek1, AvailableManHoursWeek2, AvailableManHoursWeek3, AvailableManHoursWeek4, AvailableManHoursWeek5, AvailableManHoursWeek6, AvailableManHoursWeek7, AvailableManHoursWeek8, AvailableManHoursWeek9, AvailableManHoursWeek10, AvailableManHoursWeek11, AvailableManHoursWeek12, AvailableManHoursWeek13, AvailableManHoursWeek14, AvailableManHoursWeek15, AvailableManHoursWeek16, AvailableManHoursWeek17, AvailableManHoursWeek18, AvailableManHoursWeek19, AvailableManHoursWeek20, AvailableManHoursWeek21, AvailableManHoursWeek22, AvailableManHoursWeek23, AvailableManHoursWeek24, AvailableManHoursWeek25, AvailableManHoursWeek26, AvailableManHoursWeek27, AvailableManHoursWeek28, AvailableManHoursWeek29, AvailableManHoursWeek30, AvailableManHoursWeek31, AvailableManHoursWeek32, AvailableManHoursWeek33, AvailableManHoursWeek34, AvailableManHoursWeek35, AvailableManHoursWeek36, AvailableManHoursWeek37, AvailableManHoursWeek38, AvailableManHoursWeek39, AvailableManHoursWeek40, AvailableManHoursWeek41, AvailableManHoursWeek42, AvailableManHoursWeek43, AvailableManHoursWeek44, AvailableManHoursWeek45, AvailableManHoursWeek46, AvailableManHoursWeek47, AvailableManHoursWeek48, AvailableManHoursWeek49, AvailableManHoursWeek50, AvailableManHoursWeek51, AvailableManHoursWeek52]) AS FLOAT) AS AvailableManHours
  FROM line_capacity_wide
)
SELECT c.LineID, c.Week, c.AvailableManHours, r.hours AS RealManHours
FROM cap c LEFT JOIN real r ON r.LineID = c.LineID AND r.Week = c.Week
