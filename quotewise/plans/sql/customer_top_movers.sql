-- Per customer, the held pair with the best and the worst newest change_24h.
WITH day AS (SELECT * FROM markets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) AS rn FROM day WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
hq AS (
  SELECT h.customer_id, h.holding_id, q.exchange_id, q.base_asset, q.change_24h, q.price
  FROM holdings h JOIN q ON h.exchange_id = q.exchange_id AND h.asset_id = q.base_asset
  WHERE NOT isnan(q.change_24h)
),
g AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_24h DESC, holding_id) AS r FROM hq WHERE change_24h > 0),
l AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_24h ASC, holding_id) AS r FROM hq WHERE change_24h < 0)
SELECT customer_id, 'gainer' AS direction, holding_id, exchange_id, base_asset, change_24h, price FROM g WHERE r = 1
UNION ALL
SELECT customer_id, 'loser' AS direction, holding_id, exchange_id, base_asset, change_24h, price FROM l WHERE r = 1
