-- After the overwrite the snapshot holds every order once.
SELECT OrderID, OrderName, ManHoursOffer, StartDate, Comment FROM production_orders
