-- adjacency_round_trip: Target lists after printing and reading them back.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM link_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
fields AS (SELECT string_split(value, chr(9)) AS f FROM lines),
pairs AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM fields),
edges AS (SELECT src, dst FROM pairs WHERE dst <> '' AND dst <> src),
lists AS (SELECT src, list(dst ORDER BY dst) AS sent FROM edges GROUP BY src),
bare AS (SELECT src, sent, replace(replace(array_to_string(sent, ', '), '[', ''), ']', '') AS field FROM lists),
read_back AS (SELECT src, sent, string_split(regexp_replace(field, '(, )+$', ''), ', ') AS targets FROM bare)
SELECT src, len(sent) AS written, targets, sent = targets AS lossless FROM read_back
