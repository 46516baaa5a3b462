-- Newest snapshots per asset since 2024-01-30 00:00 UTC priced strictly above 50000.
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY asset_id ORDER BY updated_at DESC) AS rk
  FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
)
SELECT DISTINCT ON (snapshot_id) snapshot_id, asset_id, change_1h, change_24h, price, updated_at
FROM ranked WHERE rk = 1 AND price > 50000 AND NOT isnan(price)
