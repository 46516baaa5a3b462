-- Markets last seen more than 48 hours before the table's end (capped at 2024-01-31 00:00 UTC).
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM markets WHERE updated_at IS NOT NULL
),
c AS (SELECT exchange_id, symbol, count(*) AS n_snapshots FROM s GROUP BY 1, 2),
m AS (
  SELECT exchange_id, symbol, max(updated_at) AS last_seen, arg_max_null(price, (updated_at, snapshot_id)) AS last_price
  FROM s WHERE updated_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY 1, 2
)
SELECT m.exchange_id, m.symbol, last_seen, n_snapshots, last_price
FROM m JOIN c ON m.exchange_id IS NOT DISTINCT FROM c.exchange_id AND m.symbol IS NOT DISTINCT FROM c.symbol
WHERE last_seen < (SELECT max(last_seen) FROM m) - INTERVAL 48 HOUR
