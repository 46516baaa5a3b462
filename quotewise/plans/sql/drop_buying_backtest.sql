-- Purchases after a fall of more than 10% in 24 hours, each held for 72 hours, one at a time per asset.
WITH RECURSIVE s AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS n
  FROM (SELECT DISTINCT ON (snapshot_id) snapshot_id, asset_id, updated_at, price, change_24h FROM assets)
  WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0
),
fall AS (SELECT * FROM s WHERE isfinite(change_24h) AND change_24h < 0 AND -change_24h / (price - change_24h) > 0.1),
sale AS (
  SELECT fall.asset_id, fall.n, min(s.n) AS sold FROM fall
  LEFT JOIN s ON s.asset_id = fall.asset_id AND s.updated_at >= fall.updated_at + INTERVAL 72 HOUR GROUP BY 1, 2
),
step AS (
  SELECT sale.asset_id, sale.n, sold, min(fall.n) AS next FROM sale
  LEFT JOIN fall ON fall.asset_id = sale.asset_id AND fall.n > sale.sold GROUP BY 1, 2, 3
),
bought AS (
  SELECT asset_id, min(n) AS n FROM fall GROUP BY 1
  UNION ALL
  SELECT step.asset_id, step.next FROM bought JOIN step ON step.asset_id = bought.asset_id AND step.n = bought.n WHERE step.next IS NOT NULL
)
SELECT b.snapshot_id AS bought_snapshot_id, b.asset_id, b.updated_at AS bought_at, b.price AS bought_price, e.snapshot_id AS sold_snapshot_id,
       e.updated_at AS sold_at, e.price AS sold_price, e.price / b.price - 1 AS ret
FROM bought JOIN step USING (asset_id, n) JOIN s b ON b.asset_id = bought.asset_id AND b.n = bought.n
LEFT JOIN s e ON e.asset_id = step.asset_id AND e.n = step.sold
