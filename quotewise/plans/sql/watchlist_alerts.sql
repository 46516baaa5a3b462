-- How often each watchlist entry's rule was met since the entry was made, and when first.
WITH s AS (SELECT DISTINCT snapshot_id, asset_id, updated_at, price, change_1h, change_24h FROM assets WHERE updated_at IS NOT NULL),
m AS (
  SELECT snapshot_id, asset_id, updated_at, price, 'price_above' AS rule, price AS v FROM s
  UNION ALL SELECT snapshot_id, asset_id, updated_at, price, 'drop_1h', CASE WHEN change_1h < 0 AND price <> change_1h THEN -change_1h / (price - change_1h) END FROM s
  UNION ALL SELECT snapshot_id, asset_id, updated_at, price, 'drop_24h', CASE WHEN change_24h < 0 AND price <> change_24h THEN -change_24h / (price - change_24h) END FROM s
),
hits AS (
  SELECT w.watch_id, m.* FROM watchlist w
  JOIN m ON m.asset_id = w.asset_id AND m.rule = w.rule AND m.updated_at >= w.created_at AND NOT isnan(m.v) AND NOT isnan(w.threshold) AND m.v > w.threshold
)
SELECT w.watch_id, w.customer_id, count(h.watch_id) AS n_alerts, arg_min(h.snapshot_id, (h.updated_at, h.snapshot_id)) AS first_snapshot_id,
       min(h.updated_at) AS first_at, arg_min(h.price, (h.updated_at, h.snapshot_id)) AS first_price
FROM watchlist w LEFT JOIN hits h ON h.watch_id = w.watch_id GROUP BY w.watch_id, w.customer_id
