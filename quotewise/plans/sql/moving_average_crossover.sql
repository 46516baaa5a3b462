-- Crossings of the 6-snapshot and 24-snapshot simple moving averages.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0),
m AS (
  SELECT *,
    row_number() OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS seq,
    avg(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
    avg(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS s24
  FROM s
),
d AS (SELECT *, CASE WHEN seq >= 24 THEN s6 END AS sma_short, CASE WHEN seq >= 24 THEN s24 END AS sma_long FROM m),
e AS (
  SELECT *, sma_short - sma_long AS dd,
         lag(sma_short - sma_long) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS prev_d
  FROM d
)
SELECT snapshot_id, asset_id, updated_at, CASE WHEN prev_d < 0 AND dd > 0 THEN 'up' ELSE 'down' END AS direction,
       sma_short, sma_long
FROM e WHERE (prev_d < 0 AND dd > 0) OR (prev_d > 0 AND dd < 0)
