-- Every holding with its pair's single newest quote over the whole table.
WITH day AS (SELECT * FROM markets),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) AS rn FROM day WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)
SELECT h.holding_id, h.exchange_id, h.asset_id, q.snapshot_id, q.symbol, q.price, q.change_24h, q.updated_at
FROM holdings h JOIN q ON h.exchange_id = q.exchange_id AND h.asset_id = q.base_asset
