-- mass_accounting: Mass sent, delivered and lost to truncation.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
unit AS (SELECT CAST('100000000000000000000' AS HUGEINT) AS p),
degrees AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
ends AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
acc AS (
  SELECT (SELECT count(*) FROM degrees) AS sources,
         (SELECT count(*) FROM ends) AS nodes,
         (SELECT count(*) FROM edges) AS edges,
         (SELECT count(*) FROM degrees) * CAST(1597801425238871313 AS HUGEINT) AS sent,
         (SELECT coalesce(sum((CAST(1597801425238871313 AS HUGEINT) // n) * n), 0) FROM degrees) AS total
)
SELECT CAST(sources AS BIGINT) AS sources, CAST(nodes AS BIGINT) AS nodes, CAST(edges AS BIGINT) AS edges,
       CAST(CAST((sent) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((sent) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS sent, CAST(CAST((total) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((total) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS total, CAST(CAST((sent - total) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((sent - total) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS lost
FROM acc
