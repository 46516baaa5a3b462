-- The one day row with the most negative change_24h.
SELECT asset_id, updated_at, change_24h FROM assets
WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND change_24h < 0 AND NOT isnan(change_24h)
ORDER BY change_24h, asset_id NULLS LAST, updated_at
LIMIT 1
