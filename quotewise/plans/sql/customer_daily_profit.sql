-- Value of each customer's coins at the end of 2024-01-01 .. 2024-01-30, money paid in, and profit.
WITH days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(30) t(i)),
owned AS (
  SELECT coalesce(CAST(h.customer_id AS VARCHAR), '') AS who, h.customer_id, h.exchange_id, h.asset_id, t.quantity_e8 / 1e8 AS coins,
         CAST(t.traded_at AT TIME ZONE 'UTC' AS DATE) AS d, CASE WHEN NOT isnan(t.price) THEN t.price END AS price
  FROM trades t JOIN holdings h ON h.holding_id = t.holding_id
),
quote AS (
  SELECT days.d, exchange_id, base_asset, price FROM days
  JOIN markets m ON m.updated_at < CAST(days.d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AND price IS NOT NULL AND NOT isnan(price)
  QUALIFY row_number() OVER (PARTITION BY days.d, exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) = 1
),
held AS (
  SELECT days.d, who, any_value(customer_id) AS customer_id, exchange_id, asset_id, sum(coins) AS coins,
         coalesce(sum(coins * price) FILTER (WHERE o.d = days.d), 0) AS paid
  FROM days JOIN owned o ON o.d <= days.d GROUP BY days.d, who, exchange_id, asset_id
),
daily AS (
  SELECT h.d, who, any_value(customer_id) AS customer_id, coalesce(sum(coins * q.price), 0) AS value, sum(paid) AS net_paid
  FROM held h LEFT JOIN quote q ON q.d = h.d AND q.exchange_id = h.exchange_id AND q.base_asset = h.asset_id
  GROUP BY h.d, who
)
SELECT customer_id, d AS quote_date, round(value, 2) AS value, round(net_paid, 2) AS net_paid,
       CASE WHEN d > DATE '2024-01-01' THEN round(value - coalesce(lag(value) OVER (PARTITION BY who ORDER BY d), 0) - net_paid, 2) END AS profit
FROM daily
