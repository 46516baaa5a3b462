-- Low, high and gap of every asset's prices since 2024-01-30.
SELECT asset_id, min(p) AS min_price, max(p) AS max_price, max(p) - min(p) AS diff_price
FROM (
  SELECT asset_id, CASE WHEN NOT isnan(price) THEN price END AS p
  FROM assets WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
) GROUP BY asset_id
