-- Orders, quoted hours and first start per client, ignoring case and surrounding white space.
SELECT lower(regexp_replace(Client, '^\s+|\s+$', '', 'g')) AS client_key, count(*) AS n_orders,
       sum(CAST(ManHoursOffer AS DOUBLE)) AS quoted_hours, min(StartDate) AS first_start
FROM production_orders GROUP BY 1
