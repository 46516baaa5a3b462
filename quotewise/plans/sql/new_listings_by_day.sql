-- First sighting of every asset and market.
WITH e AS (
  SELECT 'asset' AS kind, asset_id AS entity, updated_at, snapshot_id, created_at
  FROM assets WHERE updated_at IS NOT NULL AND asset_id IS NOT NULL
  UNION ALL
  SELECT 'market', exchange_id || ' ' || symbol, updated_at, snapshot_id, created_at
  FROM markets WHERE updated_at IS NOT NULL AND exchange_id IS NOT NULL AND symbol IS NOT NULL
)
SELECT kind, entity, min(updated_at) AS first_seen, CAST(timezone('UTC', min(updated_at)) AS DATE) AS first_date,
       arg_min_null(created_at, (updated_at, snapshot_id)) AS listed_at
FROM e GROUP BY 1, 2
