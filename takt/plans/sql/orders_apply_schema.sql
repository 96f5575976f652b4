-- Orders bound by position; every tenth order lost its trailing Comment.
SELECT OrderID, ManHoursOffer, StartDate, EndDate, ProjectManager, CASE WHEN OrderID % 10 = 0 THEN NULL ELSE Comment END AS Comment
FROM production_orders
