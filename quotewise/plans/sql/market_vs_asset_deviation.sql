-- Market quotes more than 5% away from the asset feed's newest price at or before them.
WITH q AS (
  SELECT DISTINCT ON (snapshot_id) * FROM markets
  WHERE updated_at IS NOT NULL AND base_asset IS NOT NULL AND isfinite(price) AND price > 0
),
a AS (SELECT * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0),
m AS (
  SELECT q.snapshot_id, q.exchange_id, q.symbol, q.updated_at, q.price, a.snapshot_id AS asid, a.price AS ap,
         row_number() OVER (PARTITION BY q.snapshot_id ORDER BY a.updated_at DESC, a.snapshot_id DESC) AS rn
  FROM q JOIN a ON a.asset_id = q.base_asset AND a.updated_at <= q.updated_at
)
SELECT snapshot_id, exchange_id, symbol, updated_at, price, asid AS asset_snapshot_id, ap AS asset_price,
       price / ap - 1 AS deviation
FROM m WHERE rn = 1 AND abs(price / ap - 1) > 0.05
