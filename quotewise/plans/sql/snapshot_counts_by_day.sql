-- Rows, distinct snapshots and distinct entities per table and UTC date.
SELECT 'assets' AS table_name, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date,
       count(*) AS rows, count(DISTINCT snapshot_id) AS snapshots, count(DISTINCT asset_id) AS entities
FROM assets GROUP BY 2
UNION ALL
SELECT 'markets', CAST(timezone('UTC', updated_at) AS DATE), count(*), count(DISTINCT snapshot_id),
       count(DISTINCT CASE WHEN exchange_id IS NOT NULL AND symbol IS NOT NULL THEN exchange_id || chr(0) || symbol END)
FROM markets GROUP BY 2
