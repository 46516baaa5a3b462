-- Daily dirty-value counts per table, every stored row counted.
WITH t AS (
  SELECT 'assets' AS table_name, snapshot_id, updated_at, asset_id IS NULL AS null_key, price, change_24h FROM assets
  UNION ALL
  SELECT 'markets', snapshot_id, updated_at, base_asset IS NULL, price, change_24h FROM markets
)
SELECT table_name, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date,
       count(*) AS rows,
       count(*) - count(DISTINCT snapshot_id) AS copies,
       count(*) FILTER (WHERE null_key) AS null_key,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE isfinite(price) AND price <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE change_24h IS NULL OR isnan(change_24h)) AS null_change_24h,
       count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future_rows
FROM t GROUP BY 1, 2
