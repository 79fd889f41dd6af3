-- damaged_ids: Targets the adjacency text hand-off changes.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
targets AS (SELECT dst AS node, count(*) AS n FROM edges GROUP BY dst),
parsed AS (SELECT node, n, (CASE WHEN replace(replace(node, '[', ''), ']', '') <> '' AND regexp_replace(replace(replace(node, '[', ''), ']', ''), '(, )+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(regexp_replace(replace(replace(node, '[', ''), ']', ''), '(, )+$', ''), ', ') END) AS items FROM targets),
b AS (SELECT node, n, CASE WHEN len(items) = 0 THEN [''] ELSE items END AS becomes FROM parsed)
SELECT node, becomes, CAST(n AS BIGINT) AS edges FROM b WHERE becomes <> [node]
