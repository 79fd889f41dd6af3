-- skipped_files: Hidden files of the listing with their loaded line counts.
-- DuckDB, over the line tables registered as views.

WITH hidden_lines AS (
  SELECT DISTINCT file, pos FROM (
    SELECT file, pos FROM link_lines UNION ALL SELECT file, pos FROM adjacency_lines
    UNION ALL SELECT file, pos FROM amount_lines)
  WHERE (strpos(file, '/_') > 0 OR strpos(file, '/.') > 0)
),
counts AS (SELECT file, count(*) AS n FROM hidden_lines GROUP BY file)
SELECT l.path, CAST(l.size_bytes AS BIGINT) AS size_bytes, CAST(coalesce(c.n, 0) AS BIGINT) AS lines
FROM file_listing l LEFT JOIN counts c ON c.file = l.path
WHERE (strpos(l.path, '/_') > 0 OR strpos(l.path, '/.') > 0)
