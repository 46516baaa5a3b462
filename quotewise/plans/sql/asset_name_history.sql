-- Validity intervals of each asset's display-name versions.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM assets
  WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND name IS NOT NULL
),
f AS (
  SELECT *, lag(name) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id) AS prev_name FROM s
),
v AS (
  SELECT *, sum(CASE WHEN prev_name IS NULL OR prev_name <> name THEN 1 ELSE 0 END)
            OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM f
),
g AS (
  SELECT asset_id, version, arg_min(name, (updated_at, snapshot_id)) AS name, min(updated_at) AS valid_from, count(*) AS n
  FROM v GROUP BY 1, 2
)
SELECT asset_id, CAST(version AS INTEGER) AS version, name, valid_from,
       lead(valid_from) OVER (PARTITION BY asset_id ORDER BY version) AS valid_to, n
FROM g
