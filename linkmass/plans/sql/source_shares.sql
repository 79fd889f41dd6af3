-- source_shares: Out-degree, starting mass and truncated share per source.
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
SELECT src, CAST(n AS BIGINT) AS out_degree, CAST('0.01597801425238871313' AS DECIMAL(38,20)) AS mass,
       CAST(CAST((CAST(1597801425238871313 AS HUGEINT) // n) // (SELECT p FROM unit) AS VARCHAR) || '.' || lpad(CAST((CAST(1597801425238871313 AS HUGEINT) // n) % (SELECT p FROM unit) AS VARCHAR), 20, '0') AS DECIMAL(38,20)) AS share
FROM degrees
