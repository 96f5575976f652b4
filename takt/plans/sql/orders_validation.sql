-- Orders failing any planning check, with every failed check in order.
WITH c AS (
  SELECT OrderID, concat_ws(',',
      CASE WHEN StartDate IS NULL OR EndDate IS NULL THEN 'NULL_DATE' END,
      CASE WHEN StartDate > EndDate THEN 'REVERSED' END,
      CASE WHEN ManHoursOffer IS NULL OR ManHoursOffer <= 0 THEN 'NO_HOURS' END,
      CASE WHEN ProductionLine IS NULL THEN 'NO_LINE' END,
      CASE WHEN ProductionLine IS NOT NULL AND ProductionLine NOT IN (SELECT LineID FROM line_capacity_wide WHERE LineID IS NOT NULL) THEN 'UNKNOWN_LINE' END,
      CASE WHEN ProjectManager IS NOT NULL AND ProjectManager NOT IN (SELECT EmpID FROM employees_raw WHERE EmpID IS NOT NULL) THEN 'UNKNOWN_MANAGER' END
    ) AS reasons
  FROM production_orders
)
SELECT CAST(OrderID AS BIGINT) AS OrderID, reasons FROM c WHERE reasons <> ''
