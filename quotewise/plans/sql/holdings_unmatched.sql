-- Holdings with no exactly matching market row, and why.
SELECT h.holding_id, h.customer_id, h.exchange_id, h.asset_id,
  CASE
    WHEN h.exchange_id IS NULL OR h.asset_id IS NULL THEN 'null_key'
    WHEN EXISTS (
      SELECT 1 FROM markets m
      WHERE upper(trim(m.exchange_id)) = upper(trim(h.exchange_id)) AND upper(trim(m.base_asset)) = upper(trim(h.asset_id))
    ) THEN 'case_or_space'
    ELSE 'no_market'
  END AS reason
FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.exchange_id = h.exchange_id AND m.base_asset = h.asset_id)
