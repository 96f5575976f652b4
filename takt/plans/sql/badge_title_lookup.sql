-- Employee, title and login eligibility behind every badge scan.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id), staff AS (SELECT EmpID, any_value(Title) AS Title FROM employees_raw GROUP BY EmpID),
b AS (SELECT scan_id, CASE WHEN regexp_full_match(trim(string_split(Z, ':')[2], ' '), '[0-9]+') THEN TRY_CAST(trim(string_split(Z, ':')[2], ' ') AS BIGINT) END AS emp_id FROM scans
      WHERE len(string_split(Z, ':')) = 3 AND string_split(Z, ':')[1] = 'E')
SELECT b.scan_id, b.emp_id, s.Title AS title, coalesce(starts_with(s.Title, 'Production Technician'), false) AS eligible
FROM b LEFT JOIN staff s ON s.EmpID = b.emp_id
