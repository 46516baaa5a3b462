-- Snapshots of 2024-01-30 whose change_24h disagrees with the history by more than 5% of the price.
WITH base AS (SELECT * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price)),
chk AS (
  SELECT DISTINCT ON (snapshot_id) * FROM base
  WHERE change_24h IS NOT NULL
    AND updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
),
m AS (
  SELECT c.snapshot_id, c.asset_id, c.updated_at, c.change_24h, c.price, b.price AS bp,
         row_number() OVER (PARTITION BY c.snapshot_id ORDER BY b.updated_at DESC, b.snapshot_id DESC) AS rn
  FROM chk c JOIN base b ON b.asset_id = c.asset_id AND b.updated_at <= c.updated_at - INTERVAL 24 HOUR
)
SELECT snapshot_id, asset_id, updated_at, change_24h, price - bp AS implied, change_24h - (price - bp) AS gap
FROM m WHERE rn = 1 AND (isnan(change_24h) OR abs(change_24h - (price - bp)) > 0.05 * abs(price))
