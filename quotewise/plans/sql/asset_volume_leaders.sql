-- Top 10 assets per day by the volume of their last snapshot that day.
WITH k AS (
  SELECT * FROM (
    SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date,
           row_number() OVER (PARTITION BY asset_id, CAST(timezone('UTC', updated_at) AS DATE)
                              ORDER BY updated_at DESC, snapshot_id DESC) AS rn
    FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1 AND volume_24h IS NOT NULL AND NOT isnan(volume_24h)
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY quote_date ORDER BY volume_24h DESC, asset_id) AS INTEGER) AS rank FROM k)
SELECT quote_date, rank, asset_id, volume_24h, price FROM r WHERE rank <= 10
