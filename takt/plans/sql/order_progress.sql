-- Elements started and finished per order name, and whether the name is a stored order.
WITH e AS (SELECT OrderName, count(*) AS n FROM activities GROUP BY WorkplaceNumber, OrderName, PositionName, ElementNumber)
SELECT OrderName, count(*) AS started, count(*) FILTER (WHERE n >= 2) AS finished,
       OrderName IN (SELECT OrderName FROM production_orders WHERE OrderName IS NOT NULL) AS known
FROM e GROUP BY OrderName
