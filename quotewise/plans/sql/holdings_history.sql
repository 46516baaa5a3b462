-- Every holding with every stored snapshot of its pair.
WITH m AS (SELECT DISTINCT ON (snapshot_id) * FROM markets)
SELECT h.holding_id, m.snapshot_id, m.exchange_id, m.base_asset, m.quote_asset, m.price, m.updated_at, m.hour_minute
FROM holdings h JOIN m ON h.exchange_id = m.exchange_id AND h.asset_id = m.base_asset
