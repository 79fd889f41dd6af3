-- ingest_completeness: Listed sizes against the bytes of the loaded lines.
-- DuckDB, over the line tables registered as views.

WITH visible AS (
  SELECT DISTINCT file, pos, value FROM (
    SELECT file, pos, value FROM link_lines UNION ALL SELECT file, pos, value FROM adjacency_lines
    UNION ALL SELECT file, pos, value FROM amount_lines)
  WHERE NOT (strpos(file, '/_') > 0 OR strpos(file, '/.') > 0)
),
loaded AS (SELECT file, sum(octet_length(encode(value)) + 1) AS b, count(*) AS n FROM visible GROUP BY file),
listed AS (SELECT path, size_bytes FROM file_listing WHERE NOT (strpos(path, '/_') > 0 OR strpos(path, '/.') > 0))
SELECT coalesce(l.path, d.file) AS path, CAST(l.size_bytes AS BIGINT) AS listed_bytes,
       CAST(coalesce(d.b, 0) AS BIGINT) AS loaded_bytes, CAST(coalesce(d.n, 0) AS BIGINT) AS lines,
       coalesce(l.size_bytes = coalesce(d.b, 0), false) AS complete
FROM listed l FULL OUTER JOIN loaded d ON l.path = d.file
