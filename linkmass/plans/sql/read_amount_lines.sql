-- read_amount_lines: Printed amounts read as exact decimals.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM amount_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
amounts AS (
  SELECT file, pos, string_split(file, '/')[2] AS run, string_split(value, chr(9))[1] AS node,
         CAST(trim(replace(string_split(value, chr(9))[2], ',', '')) AS DECIMAL(38,20)) AS amount
  FROM lines
)
SELECT file, pos, run, node, amount FROM amounts
