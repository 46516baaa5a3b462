-- The allocation report per customer; null customer ids form one portfolio.
WITH day AS (SELECT * FROM markets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) AS rn FROM day WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT h.customer_id, h.holding_id, q.exchange_id || ' ' || q.base_asset AS label, q.price
  FROM holdings h JOIN q ON h.exchange_id = q.exchange_id AND h.asset_id = q.base_asset
)
SELECT customer_id, holding_id, label, price,
       price / NULLIF(sum(price) OVER (PARTITION BY customer_id), 0) AS share
FROM s
