-- Newest snapshots per asset since 2024-01-30 whose change_24h is a fall of more than 10% of the prior price.
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY asset_id ORDER BY updated_at DESC) AS rk
  FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
SELECT DISTINCT ON (snapshot_id) snapshot_id, asset_id, change_24h, price, updated_at, price - change_24h AS price_24h_ago
FROM ranked
WHERE rk = 1 AND change_24h < 0 AND NOT isnan(change_24h) AND NOT isnan(price)
  AND NOT isnan(price - change_24h) AND price - change_24h <> 0
  AND -change_24h / (price - change_24h) > 0.1
