-- Orders of line 1 touching 26 Feb - 3 Mar 2024, ends included.
SELECT OrderID, StartDate, EndDate, ManHoursOffer FROM production_orders
WHERE ProductionLine = 1 AND StartDate <= DATE '2024-03-03' AND EndDate >= DATE '2024-02-26'
