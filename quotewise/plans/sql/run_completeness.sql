-- Per run: counts, and markets added or dropped since the run before.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) *, CAST(timezone('UTC', updated_at) AS DATE) AS quote_date
  FROM markets WHERE updated_at IS NOT NULL
),
c AS (
  SELECT quote_date, hour_minute, count(*) AS n_snapshots,
         count(DISTINCT CASE WHEN exchange_id IS NOT NULL AND symbol IS NOT NULL THEN exchange_id || chr(0) || symbol END) AS n_markets,
         count(DISTINCT exchange_id) AS n_exchanges,
         row_number() OVER (ORDER BY quote_date, hour_minute) AS run_no
  FROM s GROUP BY 1, 2
),
p AS (
  SELECT DISTINCT c.run_no, s.exchange_id, s.symbol FROM s JOIN c USING (quote_date, hour_minute)
  WHERE s.exchange_id IS NOT NULL AND s.symbol IS NOT NULL
)
SELECT quote_date, hour_minute, n_snapshots, n_markets, n_exchanges,
  CASE WHEN run_no > 1 THEN (SELECT count(*) FROM p WHERE p.run_no = c.run_no
       AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_no = c.run_no - 1 AND q.exchange_id = p.exchange_id AND q.symbol = p.symbol)) END AS markets_added,
  CASE WHEN run_no > 1 THEN (SELECT count(*) FROM p WHERE p.run_no = c.run_no - 1
       AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_no = c.run_no AND q.exchange_id = p.exchange_id AND q.symbol = p.symbol)) END AS markets_dropped
FROM c
