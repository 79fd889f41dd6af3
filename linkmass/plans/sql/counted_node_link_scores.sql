-- counted_node_link_scores: Scoring step with the node count taken from the data.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
ends AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
nb AS (SELECT (CAST(1000 AS HUGEINT) * (SELECT p FROM unit)) // (SELECT count(*) FROM ends) AS b),
degrees AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
contribs AS (
  SELECT e.dst AS node, (SELECT b FROM nb) // d.n AS u FROM edges e JOIN degrees d USING (src)
  UNION ALL SELECT src, CAST(0 AS HUGEINT) FROM degrees
),
scores AS (SELECT node, sum(u) AS u FROM contribs GROUP BY node)
SELECT node, CAST(CAST((u) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((u) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS score FROM scores
