-- Quotes repeated unchanged under two or more snapshot ids.
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM markets WHERE updated_at IS NOT NULL)
SELECT exchange_id, symbol, updated_at, count(*) AS n_snapshots,
       list_sort(list_distinct(list(hour_minute))) AS labels, min(snapshot_id) AS first_snapshot_id
FROM s GROUP BY 1, 2, 3 HAVING count(*) >= 2
