-- Hourly OHLC bars per asset.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM assets
  WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
)
SELECT asset_id, date_trunc('hour', updated_at) AS hour_start,
       arg_min_null(price, (updated_at, snapshot_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max_null(price, (updated_at, snapshot_id)) AS close, count(*) AS n
FROM s GROUP BY 1, 2
