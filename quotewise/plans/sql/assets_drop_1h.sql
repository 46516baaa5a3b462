-- Newest snapshots per asset since 2024-01-30 whose change_1h is a fall of more than 10% of the prior price.
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY asset_id ORDER BY updated_at DESC) AS rk
  FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
SELECT DISTINCT ON (snapshot_id) snapshot_id, asset_id, change_1h, price, updated_at, price - change_1h AS price_1h_ago
FROM ranked
WHERE rk = 1 AND change_1h < 0 AND NOT isnan(change_1h) AND NOT isnan(price)
  AND NOT isnan(price - change_1h) AND price - change_1h <> 0
  AND -change_1h / (price - change_1h) > 0.1
