-- Coins left in every holding at the end of 2024-01-30, their average cost, value and open gain.
WITH RECURSIVE t AS (
  SELECT holding_id, quantity_e8 AS q, row_number() OVER (PARTITION BY holding_id ORDER BY traded_at, trade_id) AS n,
         CASE WHEN isfinite(price) THEN price ELSE 0 END AS price
  FROM trades WHERE traded_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
),
run AS (
  SELECT holding_id, CAST(0 AS BIGINT) AS n, CAST(0 AS BIGINT) AS coins, CAST(0 AS DOUBLE) AS cost FROM t WHERE n = 1
  UNION ALL
  SELECT t.holding_id, t.n, greatest(coins + q, 0),
         CASE WHEN q >= 0 THEN cost + q / 1e8 * price WHEN coins + q <= 0 THEN 0 ELSE cost * (coins + q) / coins END
  FROM run JOIN t ON t.holding_id = run.holding_id AND t.n = run.n + 1
),
final AS (SELECT holding_id, max_by(coins, n) AS coins, max_by(cost, n) AS cost FROM run GROUP BY holding_id),
quote AS (
  SELECT exchange_id, base_asset, price FROM markets
  WHERE price IS NOT NULL AND NOT isnan(price) AND updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) = 1
)
SELECT h.holding_id, h.customer_id, h.exchange_id, h.asset_id, f.coins AS coins_e8, round(f.cost, 2) AS cost,
       round(f.coins / 1e8 * q.price, 2) AS value, round(f.coins / 1e8 * q.price - f.cost, 2) AS gain
FROM holdings h JOIN final f ON f.holding_id = h.holding_id AND f.coins > 0
LEFT JOIN quote q ON q.exchange_id = h.exchange_id AND q.base_asset = h.asset_id
