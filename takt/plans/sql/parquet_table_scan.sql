-- The stored activities, every row and column as stored.
SELECT ActivityID, WorkplaceNumber, OrderName, PositionName, ElementNumber, Timestamp, EmpID FROM activities
