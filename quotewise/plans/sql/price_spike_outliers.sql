-- Returns whose robust score against the asset's median and MAD exceeds 6.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM assets WHERE asset_id IS NOT NULL AND updated_at IS NOT NULL AND isfinite(price) AND price > 0),
r AS (
  SELECT snapshot_id, asset_id, updated_at,
         ln(price / lag(price) OVER (PARTITION BY asset_id ORDER BY updated_at, snapshot_id)) AS ret
  FROM s
),
r2 AS (SELECT * FROM r WHERE ret IS NOT NULL),
m AS (SELECT asset_id, median(ret) AS med FROM r2 GROUP BY 1),
d AS (SELECT r2.*, m.med, abs(r2.ret - m.med) AS dev FROM r2 JOIN m USING (asset_id)),
md AS (SELECT asset_id, median(dev) AS mad FROM d GROUP BY 1),
sc AS (
  SELECT d.*, CASE WHEN md.mad <> 0 THEN (d.ret - d.med) / (1.4826 * md.mad) END AS score
  FROM d JOIN md USING (asset_id)
)
SELECT snapshot_id, asset_id, updated_at, ret, score FROM sc WHERE abs(score) > 6
