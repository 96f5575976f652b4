-- Records, distinct elements and period of every known operator.
SELECT EmpID, count(*) AS n_records,
       count(DISTINCT (WorkplaceNumber, OrderName, PositionName, ElementNumber)) AS n_elements,
       min(Timestamp) AS first_ts, max(Timestamp) AS last_ts
FROM activities WHERE EmpID IS NOT NULL GROUP BY EmpID
