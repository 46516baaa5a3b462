-- Snapshot ids stored more than once, per table.
SELECT table_name, snapshot_id, count(*) AS copies, min(CAST(timezone('UTC', updated_at) AS DATE)) AS first_date
FROM (
  SELECT 'assets' AS table_name, snapshot_id, updated_at FROM assets
  UNION ALL
  SELECT 'markets', snapshot_id, updated_at FROM markets
) GROUP BY table_name, snapshot_id HAVING count(*) >= 2
