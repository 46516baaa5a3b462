-- Chained daily index of the 50 most traded assets, 2024-01-01 .. 2024-01-30.
WITH RECURSIVE closes AS (
  SELECT asset_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS d, price, volume_24h AS v FROM assets
  WHERE asset_id IS NOT NULL AND price > 0 AND isfinite(price) AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id, d ORDER BY updated_at DESC, snapshot_id DESC) = 1
),
members AS (
  SELECT a.d, b.v, a.price / b.price AS move FROM closes a JOIN closes b ON b.asset_id = a.asset_id AND b.d = a.d - 1 AND b.v > 0 AND isfinite(b.v)
  WHERE a.d > DATE '2024-01-01' QUALIFY row_number() OVER (PARTITION BY a.d ORDER BY b.v DESC, a.asset_id) <= 50
),
moves AS (SELECT d, sum(v * move) / sum(v) AS move, count(*) AS n FROM members GROUP BY d),
chain AS (
  SELECT DATE '2024-01-01' AS index_date, CAST(100 AS DOUBLE) AS index_value, CAST(0 AS BIGINT) AS n_members
  UNION ALL
  SELECT index_date + 1, index_value * coalesce(m.move, 1), coalesce(m.n, 0) FROM chain LEFT JOIN moves m ON m.d = index_date + 1
  WHERE index_date < DATE '2024-01-30'
)
SELECT * FROM chain
