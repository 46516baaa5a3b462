-- Every parseable asset page fetch flattened to one row per record, with its cursor facts.
WITH pages_ok AS (
  SELECT *, json_extract(body, '$.assets') AS arr FROM asset_pages
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.assets') = 'ARRAY', false) ELSE false END
),
exploded AS (
  SELECT p.*, CAST(i AS INTEGER) AS position, json_extract(p.arr, '$[' || i || ']') AS rec
  FROM pages_ok p, range(CAST(json_array_length(p.arr) AS BIGINT)) t(i)
)
SELECT page_id, run_id, start, position,
       CASE WHEN json_type(body, '$.next') IS NULL OR json_type(body, '$.next') = 'NULL' THEN NULL
            ELSE regexp_full_match(json_extract_string(body, '$.next'), '[0-9]+') END AS has_next,
       CASE WHEN json_type(body, '$.next') IS NULL OR json_type(body, '$.next') = 'NULL' THEN NULL ELSE json_extract_string(body, '$.next') END AS next_cursor,
       json_extract_string(rec, '$.asset_id') AS asset_id,
       CASE WHEN json_type(rec, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(rec, '$.price') AS DOUBLE) END AS price,
       json_extract_string(rec, '$.updated_at') AS updated_at_text
FROM exploded
