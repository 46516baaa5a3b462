-- Largest fall from the running peak per asset, at its first occurrence.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0),
p AS (
  SELECT *,
    max(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
    row_number() OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS seq
  FROM s
),
d AS (SELECT *, 1 - price / peak AS dd FROM p)
SELECT asset_id, max(dd) AS max_drawdown, arg_max(peak, (dd, -seq)) AS peak_price,
       arg_max(price, (dd, -seq)) AS trough_price, arg_max(updated_at, (dd, -seq)) AS trough_at, count(*) AS n
FROM d GROUP BY asset_id
