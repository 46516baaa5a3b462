-- Value of each customer's coins on 2024-01-30 and the loss that at most 5% of the past days' price moves exceed.
WITH days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(30) t(i)),
coins AS (
  SELECT coalesce(CAST(h.customer_id AS VARCHAR), '') AS who, any_value(h.customer_id) AS customer_id, h.exchange_id, h.asset_id, sum(t.quantity_e8) / 1e8 AS coins
  FROM trades t JOIN holdings h ON h.holding_id = t.holding_id
  WHERE t.traded_at < TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY who, h.exchange_id, h.asset_id
),
quote AS (
  SELECT days.d, exchange_id, base_asset, price FROM days
  JOIN markets m ON m.updated_at < CAST(days.d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AND price > 0 AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY days.d, exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) = 1
),
losses AS (
  SELECT who, a.d, coalesce(sum(coins * z.price * coalesce(1 - a.price / b.price, 0)), 0) AS loss
  FROM coins c
  JOIN quote a ON a.exchange_id = c.exchange_id AND a.base_asset = c.asset_id AND a.d > DATE '2024-01-01'
  JOIN quote z ON z.exchange_id = c.exchange_id AND z.base_asset = c.asset_id AND z.d = DATE '2024-01-30'
  LEFT JOIN quote b ON b.exchange_id = c.exchange_id AND b.base_asset = c.asset_id AND b.d = a.d - 1
  GROUP BY who, a.d
),
people AS (SELECT DISTINCT who FROM coins),
scenarios AS (
  SELECT p.who, days.d, coalesce(l.loss, 0) AS loss FROM people p CROSS JOIN days LEFT JOIN losses l ON l.who = p.who AND l.d = days.d
  WHERE days.d > DATE '2024-01-01'
),
risk AS (
  SELECT a.who, min(a.loss) AS risk FROM scenarios a
  WHERE (SELECT count(*) FROM scenarios b WHERE b.who = a.who AND b.loss > a.loss) <= 0.05 * 29 GROUP BY a.who
),
worth AS (
  SELECT who, any_value(customer_id) AS customer_id, coalesce(sum(coins * z.price), 0) AS value FROM coins c
  LEFT JOIN quote z ON z.exchange_id = c.exchange_id AND z.base_asset = c.asset_id AND z.d = DATE '2024-01-30' GROUP BY who
)
SELECT customer_id, round(value, 2) AS value, round(greatest(risk, 0), 2) AS value_at_risk FROM worth JOIN risk ON worth.who = risk.who
