-- Primary-key values held by two or more rows, and NULL keys, of every keyed table.
SELECT 'production_orders' AS table_name, CAST(OrderID AS BIGINT) AS key_value, count(*) AS n_rows FROM production_orders GROUP BY OrderID HAVING count(*) > 1 OR OrderID IS NULL
UNION ALL
SELECT 'activities' AS table_name, CAST(ActivityID AS BIGINT) AS key_value, count(*) AS n_rows FROM activities GROUP BY ActivityID HAVING count(*) > 1 OR ActivityID IS NULL
UNION ALL
SELECT 'finance' AS table_name, CAST(OrderID AS BIGINT) AS key_value, count(*) AS n_rows FROM finance GROUP BY OrderID HAVING count(*) > 1 OR OrderID IS NULL
UNION ALL
SELECT 'workplaces' AS table_name, CAST(WorkplaceID AS BIGINT) AS key_value, count(*) AS n_rows FROM workplaces GROUP BY WorkplaceID HAVING count(*) > 1 OR WorkplaceID IS NULL
UNION ALL
SELECT 'line_capacity_wide' AS table_name, CAST(LineID AS BIGINT) AS key_value, count(*) AS n_rows FROM line_capacity_wide GROUP BY LineID HAVING count(*) > 1 OR LineID IS NULL
UNION ALL
SELECT 'employees_raw' AS table_name, CAST(EmpID AS BIGINT) AS key_value, count(*) AS n_rows FROM employees_raw GROUP BY EmpID HAVING count(*) > 1 OR EmpID IS NULL
