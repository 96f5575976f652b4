-- Code and slot fields of every distinct scan, empty fields kept.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id)
SELECT scan_id,
  CASE WHEN Z IS NULL THEN NULL ELSE CAST(len(string_split(Z, ':')) AS INT) END AS z_fields,
  string_split(Z, ':')[1] AS f1, string_split(Z, ':')[2] AS f2, string_split(Z, ':')[3] AS f3,
  CASE WHEN ID IS NULL THEN NULL ELSE CAST(len(string_split(ID, ':')) AS INT) END AS id_fields,
  string_split(ID, ':')[1] AS workplace, string_split(ID, ':')[2] AS scanner
FROM scans
