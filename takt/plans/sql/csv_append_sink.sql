-- Accepted clean staff rows, each appended twice, read back as text.
WITH v AS (
  SELECT EmpID, StartDate AS s_raw, ExitDate AS e_raw, DOB AS d_raw,
         CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS s, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS e, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS d
  FROM employees_raw),
ok AS (SELECT * FROM v WHERE NOT ((s_raw <> '' AND s IS NULL) OR (e_raw <> '' AND e IS NULL) OR (d_raw <> '' AND d IS NULL)))
SELECT CAST(EmpID AS VARCHAR) AS EmpID, strftime(s, '%Y-%m-%d') AS StartDate, strftime(e, '%Y-%m-%d') AS ExitDate,
       strftime(d, '%Y-%m-%d') AS DOB
FROM ok, range(2)
