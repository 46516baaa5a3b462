-- Holdings with corrected keys, the entry they were merged into, and that entry's trades.
WITH pairs AS (
  SELECT DISTINCT exchange_id AS e, base_asset AS a, upper(trim(exchange_id, ' ')) AS pe, upper(trim(base_asset, ' ')) AS pa
  FROM markets WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL
),
matched AS (
  SELECT h.holding_id, h.customer_id, coalesce(p.e, h.exchange_id) AS exchange_id, coalesce(p.a, h.asset_id) AS asset_id,
         CASE WHEN p.e IS NULL THEN 'unknown' WHEN p.e = h.exchange_id AND p.a = h.asset_id THEN 'valid' ELSE 'corrected' END AS status
  FROM holdings h LEFT JOIN pairs p ON p.pe = upper(trim(h.exchange_id, ' ')) AND p.pa = upper(trim(h.asset_id, ' '))
  QUALIFY row_number() OVER (PARTITION BY h.holding_id ORDER BY (p.e = h.exchange_id AND p.a = h.asset_id) DESC NULLS LAST, p.e, p.a) = 1
),
merged AS (
  SELECT *, CASE WHEN status = 'unknown' OR customer_id IS NULL THEN holding_id
                 ELSE min(holding_id) OVER (PARTITION BY customer_id, exchange_id, asset_id, status = 'unknown') END AS survivor_id
  FROM matched
),
n AS (SELECT survivor_id, count(*) AS n FROM merged JOIN trades USING (holding_id) GROUP BY 1)
SELECT m.*, coalesce(n.n, 0) AS n_trades FROM merged m LEFT JOIN n ON n.survivor_id = m.holding_id
