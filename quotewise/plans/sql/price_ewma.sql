-- Exponentially weighted moving average (alpha 0.2) by recursion over each asset's sequence.
WITH RECURSIVE s AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS seq FROM (SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0)
),
e(asset_id, seq, ewma) AS (
  SELECT asset_id, seq, price FROM s WHERE seq = 1
  UNION ALL
  SELECT s.asset_id, s.seq, 0.2 * s.price + 0.8 * e.ewma FROM e JOIN s ON s.asset_id = e.asset_id AND s.seq = e.seq + 1
)
SELECT s.snapshot_id, s.asset_id, s.updated_at, s.price, e.ewma FROM s JOIN e USING (asset_id, seq)
