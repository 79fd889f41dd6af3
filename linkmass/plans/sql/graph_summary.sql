-- graph_summary: One-row profile of the raw link graph.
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
SELECT
  CAST((SELECT count(*) FROM lines) AS BIGINT) AS lines,
  CAST((SELECT count(*) FROM pairs) AS BIGINT) AS pairs,
  CAST((SELECT count(*) FROM pairs WHERE dst = '') AS BIGINT) AS empty_targets,
  CAST((SELECT count(*) FROM pairs WHERE dst <> '' AND dst = src) AS BIGINT) AS self_loops,
  CAST((SELECT count(*) FROM edges) AS BIGINT) AS edges,
  CAST((SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS BIGINT) AS distinct_edges,
  CAST((SELECT count(*) FROM c WHERE o > 0) AS BIGINT) AS sources,
  CAST((SELECT count(*) FROM c) AS BIGINT) AS nodes,
  CAST((SELECT count(*) FROM c WHERE i = 0) AS BIGINT) AS source_only,
  CAST((SELECT count(*) FROM c WHERE o = 0) AS BIGINT) AS target_only,
  CAST((SELECT coalesce(max(o), 0) FROM c) AS BIGINT) AS max_out_degree
