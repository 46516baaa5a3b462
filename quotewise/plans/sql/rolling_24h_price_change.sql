-- Newest price before 2024-01-31 per asset against its newest price at least 24 hours older.
WITH s AS (
  SELECT * FROM assets
  WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
),
c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY updated_at DESC, snapshot_id DESC) AS rn FROM s)
  WHERE rn = 1
),
b AS (
  SELECT c.asset_id, s.updated_at, s.price,
         row_number() OVER (PARTITION BY c.asset_id ORDER BY s.updated_at DESC, s.snapshot_id DESC) AS rn
  FROM c JOIN s ON s.asset_id = c.asset_id AND s.updated_at <= c.updated_at - INTERVAL 24 HOUR
)
SELECT c.asset_id, c.updated_at, c.price, b.updated_at AS base_updated_at, b.price AS base_price,
       c.price - b.price AS change_abs, (c.price - b.price) / NULLIF(b.price, 0) AS change_ratio
FROM c LEFT JOIN (SELECT * FROM b WHERE rn = 1) b USING (asset_id)
