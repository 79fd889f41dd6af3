-- compact_link_graph: Distinct edges between numbered nodes, with their counts.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
nodes AS (
  SELECT node, row_number() OVER (ORDER BY node) - 1 AS id
  FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
)
SELECT s.id AS src_id, d.id AS dst_id, count(*) AS links
FROM edges e JOIN nodes s ON e.src = s.node JOIN nodes d ON e.dst = d.node GROUP BY ALL
