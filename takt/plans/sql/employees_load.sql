-- One row per employee: title, clean dates, login eligibility, still employed.
WITH e AS (SELECT EmpID, any_value(Title) AS Title, any_value(StartDate) AS StartDate, any_value(ExitDate) AS ExitDate,
                  any_value(DOB) AS DOB FROM employees_raw GROUP BY EmpID)
SELECT CAST(EmpID AS BIGINT) AS EmpID, Title, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(StartDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS StartDate, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(ExitDate, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS ExitDate, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(DOB, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS DOB,
       coalesce(starts_with(Title, 'Production Technician'), false) AS eligible, (ExitDate IS NULL OR ExitDate = '') AS active
FROM e
