-- The 10 assets whose newest day snapshot shows the most extreme 24 h change (decliners).
WITH chosen AS (
  SELECT *, row_number() OVER (
    PARTITION BY asset_id
    ORDER BY updated_at DESC, CASE WHEN isnan(change_24h) THEN NULL ELSE change_24h END ASC NULLS LAST, snapshot_id
  ) AS rn
  FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND asset_id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY change_24h ASC, asset_id) AS INTEGER) AS rank,
       asset_id, snapshot_id, change_24h, price, updated_at
FROM chosen WHERE rn = 1 AND change_24h < 0 AND NOT isnan(change_24h)
ORDER BY change_24h ASC, asset_id
LIMIT 10
