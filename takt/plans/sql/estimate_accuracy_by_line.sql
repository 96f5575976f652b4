-- Actual against quoted hours per line over orders with both.
SELECT CAST(ProductionLine AS BIGINT) AS ProductionLine, count(*) AS n_orders,
       sum(CAST(ManHoursOffer AS DOUBLE)) AS offer_hours, sum(CAST(ManHoursAfterProduction AS DOUBLE)) AS actual_hours,
       sum(CAST(ManHoursAfterProduction AS DOUBLE)) / sum(CAST(ManHoursOffer AS DOUBLE)) AS ratio
FROM production_orders WHERE ManHoursAfterProduction IS NOT NULL AND ManHoursOffer > 0 GROUP BY ProductionLine
