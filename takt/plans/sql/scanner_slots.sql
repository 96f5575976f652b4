-- Every workplace scanner slot with its stored occupant.
WITH slots AS (
  SELECT WorkplaceID, 1 AS scanner, CurrentScanerUser1 AS occupant FROM workplaces UNION ALL
  SELECT WorkplaceID, 2, CurrentScanerUser2 FROM workplaces UNION ALL
  SELECT WorkplaceID, 3, CurrentScanerUser3 FROM workplaces UNION ALL
  SELECT WorkplaceID, 4, CurrentScanerUser4 FROM workplaces UNION ALL
  SELECT WorkplaceID, 5, CurrentScanerUser5 FROM workplaces)
SELECT CAST(WorkplaceID AS BIGINT) AS WorkplaceID, CAST(scanner AS INT) AS scanner, CAST(occupant AS BIGINT) AS occupant,
       (occupant IS NULL OR occupant = 0) AS free
FROM slots
