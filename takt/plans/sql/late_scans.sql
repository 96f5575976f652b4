-- Scans that arrived after an earlier-arriving scan of the same ID made over an hour later.
WITH scans AS (SELECT scan_id, any_value(ts) AS ts, any_value(Z) AS Z, any_value(ID) AS ID, count(*) AS copies FROM scan_requests GROUP BY scan_id),
r AS (SELECT scan_id, ID, ts, max(epoch_us(ts)) OVER (PARTITION BY ID ORDER BY scan_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
      FROM scans WHERE ID IS NOT NULL AND ID <> '')
SELECT scan_id, ID, ts, prior_us - epoch_us(ts) AS lag_us FROM r WHERE prior_us - epoch_us(ts) > 3600000000
