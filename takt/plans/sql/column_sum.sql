-- Sum of quoted man-hours over all orders, in double precision.
SELECT sum(CAST(ManHoursOffer AS DOUBLE)) AS total_offer, count(ManHoursOffer) AS n_values FROM production_orders
