-- Every employee with whether the title may log in.
WITH staff AS (SELECT EmpID, any_value(Title) AS Title FROM employees_raw GROUP BY EmpID)
SELECT CAST(EmpID AS BIGINT) AS EmpID, Title, coalesce(starts_with(Title, 'Production Technician'), false) AS eligible FROM staff
