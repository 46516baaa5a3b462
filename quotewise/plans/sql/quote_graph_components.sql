-- Connected components of assets and quote currencies, by recursive reachability.
WITH RECURSIVE e AS (
  SELECT DISTINCT base_asset AS a, quote_asset AS b FROM markets WHERE base_asset IS NOT NULL AND quote_asset IS NOT NULL
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT a, a FROM e UNION SELECT b, b FROM e),
r(node, reach) AS (
  SELECT a, b FROM u
  UNION
  SELECT r.node, u.b FROM r JOIN u ON r.reach = u.a
),
c AS (SELECT node, min(reach) AS component FROM r GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
