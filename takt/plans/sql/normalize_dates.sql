-- Every distinct non-empty staff date text with its date, or rejected.
WITH t AS (SELECT StartDate AS raw FROM employees_raw UNION SELECT ExitDate FROM employees_raw UNION SELECT DOB FROM employees_raw),
v AS (SELECT raw, CASE WHEN len(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')) = 3 AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2], '[0-9]+') AND regexp_full_match(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3], '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3]) = 2 THEN 2000 + TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) ELSE TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[3] AS INT) END, TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[2] AS INT), TRY_CAST(string_split(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, 'Jan', '01'), 'Feb', '02'), 'mar', '03'), 'Mar', '03'), 'Apr', '04'), 'May', '05'), 'Jun', '06'), 'Jul', '07'), 'Aug', '08'), 'Sep', '09'), 'Oct', '10'), 'Nov', '11'), 'Dec', '12'), '.', '-'), '-')[1] AS INT)) AS DATE) END AS value FROM t WHERE raw IS NOT NULL AND raw <> '')
SELECT raw, value, value IS NULL AS rejected FROM v
