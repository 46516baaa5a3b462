-- Sales matched to the oldest coins still held: coins are numbered as they are bought and sold.
WITH ordered AS (
  SELECT *, sum(CAST(quantity_e8 AS HUGEINT)) OVER w AS total, sum(CAST(greatest(quantity_e8, 0) AS HUGEINT)) OVER w AS bought
  FROM trades WHERE quantity_e8 <> 0
  WINDOW w AS (PARTITION BY holding_id ORDER BY traded_at, trade_id ROWS UNBOUNDED PRECEDING)
),
lowest AS (
  SELECT *, least(0, min(total) OVER (PARTITION BY holding_id ORDER BY traded_at, trade_id ROWS UNBOUNDED PRECEDING)) AS low FROM ordered
),
stock AS (
  SELECT *, coalesce(lag(low) OVER (PARTITION BY holding_id ORDER BY traded_at, trade_id), 0) - low AS uncovered, total - low AS stock FROM lowest
),
p AS (SELECT *, bought - quantity_e8 AS x0, bought AS x1 FROM stock WHERE quantity_e8 > 0),
s AS (SELECT *, bought - stock + quantity_e8 + uncovered AS x0, bought - stock AS x1 FROM stock WHERE quantity_e8 < 0),
matches AS (
  SELECT s.trade_id AS sale_id, p.trade_id AS purchase_id, s.holding_id, s.traded_at AS sold_at, p.traded_at AS bought_at,
         least(s.x1, p.x1) - greatest(s.x0, p.x0) AS q, s.price AS sale_price, p.price AS purchase_price
  FROM s JOIN p ON s.holding_id = p.holding_id AND p.x0 < s.x1 AND s.x0 < p.x1
  UNION ALL
  SELECT trade_id, NULL, holding_id, traded_at, NULL, uncovered, price, NULL FROM s WHERE uncovered > 0
)
SELECT sale_id, purchase_id, m.holding_id, h.customer_id, sold_at, bought_at, CAST(q AS BIGINT) AS quantity_e8,
       CASE WHEN NOT isnan(sale_price) THEN q / 1e8 * sale_price END AS proceeds,
       CASE WHEN NOT isnan(purchase_price) THEN q / 1e8 * purchase_price END AS cost
FROM matches m LEFT JOIN holdings h ON h.holding_id = m.holding_id
