-- The 52 weekly capacities of every line as rows, NULL and zero kept.
SELECT CAST(LineID AS BIGINT) AS LineID, CAST(unnest(range(1, 53)) AS INT) AS Week,
       CAST(unnest([AvailableManHoursWeek1, AvailableManHoursWeek2, AvailableManHoursWeek3, AvailableManHoursWeek4, AvailableManHoursWeek5, AvailableManHoursWeek6, AvailableManHoursWeek7, AvailableManHoursWeek8, AvailableManHoursWeek9, AvailableManHoursWeek10, AvailableManHoursWeek11, AvailableManHoursWeek12, AvailableManHoursWeek13, AvailableManHoursWeek14, AvailableManHoursWeek15, AvailableManHoursWeek16, AvailableManHoursWeek17, AvailableManHoursWeek18, AvailableManHoursWeek19, AvailableManHoursWeek20, AvailableManHoursWeek21, AvailableManHoursWeek22, AvailableManHoursWeek23, AvailableManHoursWeek24, AvailableManHoursWeek25, AvailableManHoursWeek26, AvailableManHoursWeek27, AvailableManHoursWeek28, AvailableManHoursWeek29, AvailableManHoursWeek30, AvailableManHoursWeek31, AvailableManHoursWeek32, AvailableManHoursWeek33, AvailableManHoursWeek34, AvailableManHoursWeek35, AvailableManHoursWeek36, AvailableManHoursWeek37, AvailableManHoursWeek38, AvailableManHoursWeek39, AvailableManHoursWeek40, AvailableManHoursWeek41, AvailableManHoursWeek42, AvailableManHoursWeek43, AvailableManHoursWeek44, AvailableManHoursWeek45, AvailableManHoursWeek46, AvailableManHoursWeek47, AvailableManHoursWeek48, AvailableManHoursWeek49, AvailableManHoursWeek50, AvailableManHoursWeek51, AvailableManHoursWeek52]) AS FLOAT) AS AvailableManHours,
       CAST(NULL AS FLOAT) AS RealManHours
FROM line_capacity_wide
