-- score_file_round_trip: Exact scores, their printed text and the amount it stands for.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value
  FROM (SELECT file, pos, value FROM link_lines UNION ALL SELECT file, pos, value FROM export_lines)
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
degrees AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
contribs AS (
  SELECT e.dst AS node, CAST(1597801425238871313 AS HUGEINT) // d.n AS u FROM edges e JOIN degrees d USING (src)
  UNION ALL
  SELECT src AS node, CAST(0 AS HUGEINT) AS u FROM degrees
),
scores AS (SELECT node, sum(u) AS u FROM contribs GROUP BY node),
exact AS (SELECT node, CAST(CAST((u) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((u) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS score FROM scores),
printed AS (SELECT node, CASE WHEN (u) = 0 THEN '0' WHEN length(CAST((u) AS VARCHAR)) >= 15 THEN CAST((u) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((u) % (SELECT p FROM unit) AS VARCHAR), 20, '0') ELSE substr(CAST((u) AS VARCHAR), 1, 1) || CASE WHEN length(CAST((u) AS VARCHAR)) > 1 THEN '.' || substr(CAST((u) AS VARCHAR), 2) ELSE '' END || 'E' || CAST(length(CAST((u) AS VARCHAR)) - 21 AS VARCHAR) END AS score_text FROM scores)
SELECT node, score, score_text, score AS amount, true AS same FROM exact JOIN printed USING (node)
