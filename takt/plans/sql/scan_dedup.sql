-- One row per scan_id with its number of delivered copies.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id)
SELECT scan_id, ts, Z, ID, copies FROM scans
