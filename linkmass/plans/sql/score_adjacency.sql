-- score_adjacency: Scores from stored adjacency lines.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM adjacency_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
shaped AS (
  SELECT file, pos, value, string_split(value, chr(9)) AS f,
         strpos(value, chr(9)) > 0 AS has_tab,
         strpos(value, chr(9)) = 0 OR replace(substr(value, strpos(value, chr(9)) + 1), chr(9), '') = '' AS missing_tab
  FROM lines
),
parsed AS (
  SELECT file, pos, f[1] AS src, has_tab, missing_tab, f[2] = '[]' AS empty_list,
         CASE WHEN has_tab THEN (CASE WHEN replace(replace(f[2], '[', ''), ']', '') <> '' AND regexp_replace(replace(replace(f[2], '[', ''), ']', ''), '(, )+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(regexp_replace(replace(replace(f[2], '[', ''), ']', ''), '(, )+$', ''), ', ') END) END AS items
  FROM shaped
),
contribs AS (
  SELECT unnest(items) AS node, CAST(1597801425238871313 AS HUGEINT) // len(items) AS u FROM parsed
  UNION ALL SELECT src, CAST(0 AS HUGEINT) FROM parsed
),
scores AS (SELECT node, sum(u) AS u FROM contribs GROUP BY node)
SELECT node, CAST(CAST((u) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((u) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS score FROM scores
