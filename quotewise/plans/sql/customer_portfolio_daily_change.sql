-- End-of-day value per customer for 2024-01-01 .. 2024-01-30 and its change from the day before.
WITH days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS quote_date FROM range(30) t(i)),
customers AS (SELECT DISTINCT customer_id FROM holdings),
m AS (SELECT * FROM markets WHERE updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
cand AS (
  SELECT d.quote_date, h.customer_id, h.holding_id, m.price,
         row_number() OVER (PARTITION BY d.quote_date, h.holding_id
                            ORDER BY m.updated_at DESC, m.symbol ASC NULLS LAST, m.snapshot_id DESC) AS rn
  FROM days d CROSS JOIN holdings h
  JOIN m ON m.exchange_id = h.exchange_id AND m.base_asset = h.asset_id
        AND m.updated_at < CAST(d.quote_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
),
eod AS (
  SELECT c.customer_id, d.quote_date, coalesce(sum(q.price), 0) AS eod_value, count(q.price) AS priced_holdings
  FROM customers c CROSS JOIN days d
  LEFT JOIN (SELECT * FROM cand WHERE rn = 1) q ON q.quote_date = d.quote_date AND q.customer_id IS NOT DISTINCT FROM c.customer_id
  GROUP BY c.customer_id, d.quote_date
)
SELECT customer_id, quote_date, eod_value, priced_holdings,
       eod_value - lag(eod_value) OVER (PARTITION BY customer_id ORDER BY quote_date) AS change
FROM eod
