-- Badge or element for every well-formed scan.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id)
SELECT scan_id, CASE WHEN string_split(Z, ':')[1] = 'E' THEN 'BADGE' ELSE 'ELEMENT' END AS kind
FROM scans WHERE Z <> '' AND ID <> '' AND len(string_split(Z, ':')) = 3 AND len(string_split(ID, ':')) = 2
