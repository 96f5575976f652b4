-- Elements with more than two stored activity records.
SELECT WorkplaceNumber, OrderName, PositionName, ElementNumber, count(*) AS n_rows, min(Timestamp) AS first_ts,
       max(Timestamp) AS last_ts, count(DISTINCT EmpID) AS n_operators
FROM activities GROUP BY WorkplaceNumber, OrderName, PositionName, ElementNumber HAVING count(*) > 2
