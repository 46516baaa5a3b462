-- Held assets that declined in the clock second of the day's worst decliner.
WITH day AS (SELECT * FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'),
anchor AS (
  SELECT date_trunc('second', updated_at) AS control_date FROM day
  WHERE change_24h < 0 AND NOT isnan(change_24h)
  ORDER BY change_24h, asset_id NULLS LAST, updated_at LIMIT 1
)
SELECT DISTINCT ON (d.snapshot_id) d.snapshot_id, d.asset_id, d.change_1h,
       date_trunc('second', d.updated_at) AS updated_at_modified, a.control_date
FROM day d JOIN anchor a ON date_trunc('second', d.updated_at) = a.control_date
WHERE d.change_24h < 0 AND NOT isnan(d.change_24h)
  AND d.asset_id IN (SELECT asset_id FROM holdings WHERE asset_id IS NOT NULL)
