-- Per asset and UTC date: count, mean and sample deviation of snapshot-to-snapshot log returns.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0),
r AS (
  SELECT asset_id, updated_at,
         ln(price / lag(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id)) AS ret
  FROM s
)
SELECT asset_id, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date, count(*) AS n_returns,
       avg(ret) AS mean_return, stddev_samp(ret) AS volatility
FROM r WHERE ret IS NOT NULL GROUP BY 1, 2
