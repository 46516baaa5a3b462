-- Hourly value over the 24 UTC hours of 2024-01-30, each holding priced by its newest quote before the hour ends.
WITH hours AS (
  SELECT TIMESTAMPTZ '2024-01-30 00:00:00+00' + i * INTERVAL 1 HOUR AS hour_start FROM range(24) t(i)
),
m AS (SELECT * FROM markets WHERE updated_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
cand AS (
  SELECT hr.hour_start, h.holding_id, m.price,
         row_number() OVER (PARTITION BY hr.hour_start, h.holding_id
                            ORDER BY m.updated_at DESC, m.symbol ASC NULLS LAST, m.snapshot_id DESC) AS rn
  FROM hours hr CROSS JOIN holdings h
  JOIN m ON m.exchange_id = h.exchange_id AND m.base_asset = h.asset_id AND m.updated_at < hr.hour_start + INTERVAL 1 HOUR
)
SELECT hr.hour_start, coalesce(sum(c.price), 0) AS value, count(c.price) AS priced_holdings
FROM hours hr LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.hour_start = hr.hour_start
GROUP BY hr.hour_start
