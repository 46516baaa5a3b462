-- Silences of an exchange longer than 6 hours while other exchanges kept quoting.
WITH q AS (
  SELECT DISTINCT ON (snapshot_id) * FROM markets WHERE updated_at IS NOT NULL AND exchange_id IS NOT NULL
),
t AS (SELECT DISTINCT exchange_id, updated_at FROM q),
g AS (
  SELECT exchange_id, lag(updated_at) OVER (PARTITION BY exchange_id ORDER BY updated_at) AS a, updated_at AS b FROM t
),
s AS (
  SELECT exchange_id, a, b,
         (SELECT count(*) FROM q WHERE q.updated_at > g.a AND q.updated_at < g.b) AS other_quotes
  FROM g WHERE a IS NOT NULL AND epoch_us(b) - epoch_us(a) > 6 * 3600000000
)
SELECT exchange_id, a AS silent_from, b AS silent_to, (epoch_us(b) - epoch_us(a)) / 3600000000.0 AS silent_hours, other_quotes
FROM s WHERE other_quotes > 0
