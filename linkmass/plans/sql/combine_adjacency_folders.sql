-- combine_adjacency_folders: One merged, sorted list per source.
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
items AS (SELECT src, unnest(items) AS t FROM parsed),
lists AS (SELECT src, list(t ORDER BY t) AS targets FROM items GROUP BY src),
counts AS (SELECT src, count(*) AS n FROM parsed GROUP BY src)
SELECT c.src, coalesce(l.targets, CAST([] AS VARCHAR[])) AS targets, CAST(c.n AS BIGINT) AS lines
FROM counts c LEFT JOIN lists l USING (src)
