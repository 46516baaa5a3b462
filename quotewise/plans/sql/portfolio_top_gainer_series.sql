-- The day's series of the held pair whose newest change_24h wins (gainer).
WITH day AS (SELECT * FROM markets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange_id, base_asset ORDER BY updated_at DESC, symbol ASC NULLS LAST, snapshot_id DESC) AS rn FROM day WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT q.exchange_id, q.base_asset
  FROM holdings h JOIN q ON h.exchange_id = q.exchange_id AND h.asset_id = q.base_asset
  WHERE q.change_24h > 0 AND NOT isnan(q.change_24h)
  ORDER BY q.change_24h DESC, h.holding_id LIMIT 1
)
SELECT DISTINCT ON (d.snapshot_id) d.snapshot_id, d.exchange_id, d.base_asset,
       date_trunc('minute', d.updated_at) AS updated_at_modified, d.price, d.hour_minute
FROM day d JOIN w ON d.exchange_id = w.exchange_id AND d.base_asset = w.base_asset
