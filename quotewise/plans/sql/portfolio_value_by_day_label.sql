-- Portfolio value per UTC date and run label over 2024-01-01 .. 2024-01-30.
WITH m AS (
  SELECT DISTINCT ON (snapshot_id) * FROM markets
  WHERE updated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT CAST(timezone('UTC', m.updated_at) AS DATE) AS quote_date, m.hour_minute,
       sum(CASE WHEN NOT isnan(m.price) THEN m.price END) AS sum_price, count(*) AS n_quotes
FROM holdings h JOIN m ON h.exchange_id = m.exchange_id AND h.asset_id = m.base_asset
GROUP BY 1, 2
