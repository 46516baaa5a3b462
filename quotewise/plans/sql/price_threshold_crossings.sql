-- Moments the price crosses 1.0 between consecutive snapshots.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM assets
  WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
p AS (SELECT *, lag(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS prev_price FROM s)
SELECT snapshot_id, asset_id, updated_at, CASE WHEN prev_price <= 1.0 AND 1.0 < price THEN 'up' ELSE 'down' END AS direction,
       prev_price, price
FROM p WHERE (prev_price <= 1.0 AND 1.0 < price) OR (prev_price > 1.0 AND 1.0 >= price)
