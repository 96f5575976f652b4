-- The orders snapshot equals the orders table in all 13 columns.
SELECT OrderID, OrderName, Offer, Client, Quantity, ManHoursOffer, ProductionLine, StartDate, EndDate,
       ManHoursAfterProduction, ProjectManager, Status, Comment FROM production_orders
