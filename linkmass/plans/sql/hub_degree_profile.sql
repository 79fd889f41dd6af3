-- hub_degree_profile: Sources holding at least 1% of all edges.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
per_source AS (SELECT src, count(*) AS n, count(DISTINCT dst) AS d FROM edges GROUP BY src),
total AS (SELECT coalesce(sum(n), 0) AS t FROM per_source)
SELECT src, CAST(n AS BIGINT) AS out_degree, CAST(d AS BIGINT) AS distinct_targets,
       CAST((SELECT t FROM total) AS BIGINT) AS total_edges
FROM per_source WHERE n * 100 >= (SELECT t FROM total)
