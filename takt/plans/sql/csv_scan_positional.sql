-- The workplaces read back from headerless CSV, NULLs included.
SELECT WorkplaceID, LineID, CurrentScanerUser1, CurrentScanerUser2, CurrentScanerUser3, CurrentScanerUser4, CurrentScanerUser5 FROM workplaces
