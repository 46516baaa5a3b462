-- The asset with the widest price range since 2024-01-30.
SELECT asset_id, max(price) - min(price) AS diff_price
FROM assets
WHERE updated_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND price IS NOT NULL AND NOT isnan(price)
GROUP BY asset_id
ORDER BY diff_price DESC, asset_id NULLS LAST
LIMIT 1
