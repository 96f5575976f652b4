-- Every workplace with whether it loads and the first failed check.
WITH r AS (
  SELECT WorkplaceID, CASE
    WHEN WorkplaceID IS NULL OR LineID IS NULL OR CurrentScanerUser1 IS NULL OR CurrentScanerUser2 IS NULL OR CurrentScanerUser3 IS NULL
      OR CurrentScanerUser4 IS NULL OR CurrentScanerUser5 IS NULL THEN 'NULL_FIELD'
    WHEN LineID NOT IN (SELECT LineID FROM line_capacity_wide WHERE LineID IS NOT NULL) THEN 'UNKNOWN_LINE' END AS reason
  FROM workplaces)
SELECT CAST(WorkplaceID AS BIGINT) AS WorkplaceID, reason IS NULL AS accepted, reason FROM r
