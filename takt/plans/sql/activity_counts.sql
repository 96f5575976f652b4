-- Stored records of the same element at the same workplace, for every element scan.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id),
e AS (SELECT scan_id, CASE WHEN regexp_full_match(trim(string_split(ID, ':')[1], ' '), '[0-9]+') THEN TRY_CAST(trim(string_split(ID, ':')[1], ' ') AS BIGINT) END AS workplace_id, string_split(Z, ':')[1] AS OrderName,
             string_split(Z, ':')[2] AS PositionName, TRY_CAST(CASE WHEN regexp_full_match(trim(string_split(Z, ':')[3], ' '), '[0-9]+') THEN TRY_CAST(trim(string_split(Z, ':')[3], ' ') AS BIGINT) END AS INT) AS ElementNumber
      FROM scans WHERE len(string_split(Z, ':')) = 3 AND string_split(Z, ':')[1] <> 'E' AND len(string_split(ID, ':')) = 2),
c AS (SELECT WorkplaceNumber, OrderName, PositionName, ElementNumber, count(*) AS n FROM activities GROUP BY ALL)
SELECT e.scan_id, e.workplace_id, e.OrderName, e.PositionName, e.ElementNumber, coalesce(c.n, 0) AS stored_count
FROM e LEFT JOIN c ON c.WorkplaceNumber = e.workplace_id AND c.OrderName = e.OrderName
  AND c.PositionName = e.PositionName AND c.ElementNumber = e.ElementNumber
WHERE e.workplace_id IS NOT NULL AND e.ElementNumber IS NOT NULL
