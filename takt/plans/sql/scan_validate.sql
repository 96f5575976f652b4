-- Reason a scan is malformed, and field checks for the well-formed ones.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id),
d AS (SELECT scan_id, Z, ID, string_split(Z, ':') AS zf, string_split(ID, ':') AS idf FROM scans),
r AS (SELECT *, CASE WHEN Z IS NULL OR Z = '' OR ID IS NULL OR ID = '' THEN 'MISSING_PARAMS'
                     WHEN len(zf) <> 3 OR len(idf) <> 2 THEN 'BAD_FORMAT' END AS reason FROM d)
SELECT scan_id, reason,
  CASE WHEN reason IS NULL THEN (CASE WHEN regexp_full_match(trim(idf[1], ' '), '[0-9]+') THEN TRY_CAST(trim(idf[1], ' ') AS BIGINT) END) IS NOT NULL END AS workplace_ok,
  CASE WHEN reason IS NULL THEN idf[2] IN ('1', '2', '3', '4', '5') END AS scanner_ok,
  CASE WHEN reason IS NULL THEN (CASE WHEN zf[1] = 'E' THEN CASE WHEN regexp_full_match(trim(zf[2], ' '), '[0-9]+') THEN TRY_CAST(trim(zf[2], ' ') AS BIGINT) END ELSE CASE WHEN regexp_full_match(trim(zf[3], ' '), '[0-9]+') THEN TRY_CAST(trim(zf[3], ' ') AS BIGINT) END END) IS NOT NULL END AS number_ok
FROM r
