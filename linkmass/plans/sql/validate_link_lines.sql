-- validate_link_lines: Per link file: lines by shape and fields by kind.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
shaped AS (
  SELECT l.file, l.value, string_split(l.value, chr(9)) AS f FROM lines l
),
per_line AS (
  SELECT file,
         starts_with(value, '#') AS comment,
         replace(value, chr(9), '') = '' AS blank,
         value <> '' AND strpos(value, chr(9)) = 0 AS one_field,
         len(list_filter(f[2:], lambda x: x <> '')) AS filled,
         len(list_filter(f[2:], lambda x: x = '')) AS empty,
         len(list_filter(f[2:], lambda x: x <> '' AND x = f[1])) AS loops
  FROM shaped
)
SELECT file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE comment) AS BIGINT) AS comment_lines,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE one_field) AS BIGINT) AS one_field_lines,
       CAST(count(*) FILTER (WHERE filled >= 2) AS BIGINT) AS wide_lines,
       CAST(sum(empty) AS BIGINT) AS empty_fields,
       CAST(sum(loops) AS BIGINT) AS self_loops,
       CAST(sum(filled - loops) AS BIGINT) AS edges
FROM per_line GROUP BY file
