-- node_roles: Out-degree, inbound edges and role of every node.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
ends AS (SELECT src AS node, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges),
c AS (SELECT node, sum(o) AS o, sum(i) AS i FROM ends GROUP BY node)
SELECT node, CAST(o AS BIGINT) AS out_degree, CAST(i AS BIGINT) AS in_edges,
       CASE WHEN i = 0 THEN 'source_only' WHEN o = 0 THEN 'target_only' ELSE 'both' END AS role
FROM c
