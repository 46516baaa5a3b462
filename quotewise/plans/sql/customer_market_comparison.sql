-- Growth of each customer's coins and of the market index over the same days of 2024-01-02 .. 2024-01-30.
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
),
days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(30) t(i)),
quote AS (
  SELECT days.d, exchange_id, base_asset, price FROM days
  JOIN markets m ON m.updated_at < CAST(days.d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AND price > 0 AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY days.d, exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) = 1
),
held AS (
  SELECT days.d, h.holding_id, any_value(h.customer_id) AS customer_id, any_value(h.exchange_id) AS exchange_id, any_value(h.asset_id) AS asset_id,
         sum(t.quantity_e8) AS coins
  FROM days JOIN trades t ON t.traded_at < CAST(days.d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' JOIN holdings h ON h.holding_id = t.holding_id
  GROUP BY days.d, h.holding_id HAVING sum(t.quantity_e8) > 0
),
growth AS (
  SELECT b.d + 1 AS d, h.customer_id, sum(h.coins * a.price) / sum(h.coins * b.price) AS g FROM held h
  JOIN quote b ON b.d = h.d AND b.exchange_id = h.exchange_id AND b.base_asset = h.asset_id
  JOIN quote a ON a.d = h.d + 1 AND a.exchange_id = h.exchange_id AND a.base_asset = h.asset_id GROUP BY b.d, h.customer_id
)
SELECT customer_id, count(*) AS n_days, product(g) AS portfolio_growth, product(c.index_value / p.index_value) AS market_growth
FROM growth JOIN chain c ON c.index_date = d JOIN chain p ON p.index_date = d - 1 GROUP BY customer_id
