-- validate_adjacency_lines: Per adjacency file: rejected and odd lines.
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
)
SELECT file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE missing_tab) AS BIGINT) AS missing_tab,
       CAST(count(*) FILTER (WHERE has_tab AND len(items) = 0) AS BIGINT) AS no_items,
       CAST(count(*) FILTER (WHERE has_tab AND empty_list) AS BIGINT) AS empty_lists,
       CAST(coalesce(sum(len(items)) FILTER (WHERE has_tab), 0) AS BIGINT) AS items,
       CAST(coalesce(max(len(items)) FILTER (WHERE has_tab), 0) AS BIGINT) AS max_items
FROM parsed GROUP BY file
