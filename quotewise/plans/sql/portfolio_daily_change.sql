-- End-of-day portfolio value for 2024-01-01 .. 2024-01-30 and its change from the day before.
WITH days AS (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS quote_date FROM range(30) t(i)),
m AS (SELECT * FROM markets WHERE updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
cand AS (
  SELECT d.quote_date, h.holding_id, m.price,
         row_number() OVER (PARTITION BY d.quote_date, h.holding_id
                            ORDER BY m.updated_at DESC, m.symbol ASC NULLS LAST, m.snapshot_id DESC) AS rn
  FROM days d CROSS JOIN holdings h
  JOIN m ON m.exchange_id = h.exchange_id AND m.base_asset = h.asset_id
        AND m.updated_at < CAST(d.quote_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
),
eod AS (
  SELECT d.quote_date, coalesce(sum(c.price), 0) AS eod_value, count(c.price) AS priced_holdings
  FROM days d LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.quote_date = d.quote_date
  GROUP BY d.quote_date
)
SELECT quote_date, eod_value, priced_holdings, eod_value - lag(eod_value) OVER (ORDER BY quote_date) AS change
FROM eod
