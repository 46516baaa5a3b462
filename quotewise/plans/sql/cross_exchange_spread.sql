-- Per asset and hour, the spread of the newest USD prices across exchanges.
WITH k AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', updated_at) AS hour_start,
           row_number() OVER (PARTITION BY exchange_id, symbol, date_trunc('hour', updated_at)
                              ORDER BY updated_at DESC, snapshot_id DESC) AS rn
    FROM markets
    WHERE base_asset IS NOT NULL AND updated_at IS NOT NULL AND price > 0 AND NOT isnan(price)
  ) WHERE rn = 1
)
SELECT base_asset, hour_start, count(DISTINCT exchange_id) AS n_exchanges, min(price) AS min_price,
       max(price) AS max_price, (max(price) - min(price)) / min(price) AS spread_ratio
FROM k GROUP BY 1, 2 HAVING count(DISTINCT exchange_id) >= 2
