-- Orphaned references: orders of unknown managers, finance rows of unknown orders, workplaces of unknown lines.
SELECT DISTINCT 'orders_manager' AS relation, CAST(OrderID AS BIGINT) AS child_key, CAST(ProjectManager AS BIGINT) AS missing_value
FROM production_orders WHERE ProjectManager IS NOT NULL AND ProjectManager NOT IN (SELECT EmpID FROM employees_raw WHERE EmpID IS NOT NULL)
UNION ALL
SELECT DISTINCT 'finance_order', CAST(OrderID AS BIGINT), CAST(OrderID AS BIGINT)
FROM finance WHERE OrderID IS NOT NULL AND OrderID NOT IN (SELECT OrderID FROM production_orders WHERE OrderID IS NOT NULL)
UNION ALL
SELECT DISTINCT 'workplace_line', CAST(WorkplaceID AS BIGINT), CAST(LineID AS BIGINT)
FROM workplaces WHERE LineID IS NOT NULL AND LineID NOT IN (SELECT LineID FROM line_capacity_wide WHERE LineID IS NOT NULL)
