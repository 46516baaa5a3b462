-- Every asset's newest snapshots over the whole table, ties kept.
SELECT DISTINCT ON (snapshot_id) snapshot_id, asset_id, name, price, change_1h, change_24h, change_7d,
       volume_24h, status, updated_at
FROM (
  SELECT *, rank() OVER (PARTITION BY asset_id ORDER BY updated_at DESC) AS rk
  FROM assets WHERE updated_at IS NOT NULL
) WHERE rk = 1
