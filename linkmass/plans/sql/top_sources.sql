-- top_sources: The hundred sources with most edges, ties by source bytes.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
degrees AS (SELECT src, count(*) AS n FROM edges GROUP BY src)
SELECT CAST(rank AS INTEGER) AS rank, src, CAST(n AS BIGINT) AS out_degree FROM (
  SELECT row_number() OVER (ORDER BY n DESC, src) AS rank, src, n FROM degrees
) WHERE rank <= 100
