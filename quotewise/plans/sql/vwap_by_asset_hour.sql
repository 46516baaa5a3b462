-- Volume-weighted average price per asset and hour over each market's newest quote.
WITH k AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', updated_at) AS hour_start,
           row_number() OVER (PARTITION BY exchange_id, symbol, date_trunc('hour', updated_at)
                              ORDER BY updated_at DESC, snapshot_id DESC) AS rn
    FROM markets
    WHERE base_asset IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0
      AND isfinite(volume_24h) AND volume_24h > 0
  ) WHERE rn = 1
)
SELECT base_asset, hour_start, sum(price * volume_24h) / sum(volume_24h) AS vwap, count(*) AS n_markets,
       sum(volume_24h) AS total_volume
FROM k GROUP BY 1, 2
