-- Daily OHLC bars per market, with the closing row's volume.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM markets
  WHERE updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
)
SELECT exchange_id, symbol, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date,
       arg_min_null(price, (updated_at, snapshot_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max_null(price, (updated_at, snapshot_id)) AS close, count(*) AS n,
       arg_max_null(volume_24h, (updated_at, snapshot_id)) AS last_volume
FROM s GROUP BY 1, 2, 3
