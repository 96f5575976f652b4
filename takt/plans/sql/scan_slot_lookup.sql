-- The slot of every scan with a two-field ID, whether it exists, and its stored occupant.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id), slots AS (
  SELECT WorkplaceID, 1 AS scanner, CurrentScanerUser1 AS occupant FROM workplaces UNION ALL
  SELECT WorkplaceID, 2, CurrentScanerUser2 FROM workplaces UNION ALL
  SELECT WorkplaceID, 3, CurrentScanerUser3 FROM workplaces UNION ALL
  SELECT WorkplaceID, 4, CurrentScanerUser4 FROM workplaces UNION ALL
  SELECT WorkplaceID, 5, CurrentScanerUser5 FROM workplaces),
d AS (SELECT scan_id, string_split(ID, ':') AS idf FROM scans WHERE ID <> '' AND len(string_split(ID, ':')) = 2),
k AS (SELECT scan_id, CASE WHEN regexp_full_match(trim(idf[1], ' '), '[0-9]+') THEN TRY_CAST(trim(idf[1], ' ') AS BIGINT) END AS workplace_id,
             CASE WHEN idf[2] IN ('1', '2', '3', '4', '5') THEN CAST(idf[2] AS INT) END AS scanner FROM d)
SELECT k.scan_id, k.workplace_id, k.scanner, s.WorkplaceID IS NOT NULL AS known, CAST(s.occupant AS BIGINT) AS initial_occupant
FROM k LEFT JOIN slots s ON s.WorkplaceID = k.workplace_id AND s.scanner = k.scanner
