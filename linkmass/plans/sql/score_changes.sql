-- score_changes: Change of each node's summed amount between consecutive runs.
-- DuckDB, over the line tables registered as views.
WITH lines AS (
  SELECT DISTINCT file, pos, value FROM amount_lines
  WHERE strpos(file, '/_') = 0 AND strpos(file, '/.') = 0
),
amounts AS (
  SELECT file, pos, string_split(file, '/')[2] AS run, string_split(value, chr(9))[1] AS node,
         CAST(trim(replace(string_split(value, chr(9))[2], ',', '')) AS DECIMAL(38,20)) AS amount
  FROM lines
),
sums AS (SELECT run, node, sum(amount) AS amount FROM amounts GROUP BY run, node),
runs AS (SELECT run, lag(run) OVER (ORDER BY run) AS before FROM (SELECT DISTINCT run FROM sums)),
steps AS (SELECT before, run AS after FROM runs WHERE before IS NOT NULL),
cur AS (SELECT s.after AS run, x.node, x.amount FROM steps s JOIN sums x ON x.run = s.after),
prev AS (SELECT s.after AS run, x.node, x.amount FROM steps s JOIN sums x ON x.run = s.before),
j AS (SELECT coalesce(c.run, p.run) AS run, coalesce(c.node, p.node) AS node,
             coalesce(p.amount, 0) AS previous, coalesce(c.amount, 0) AS current
      FROM cur c FULL OUTER JOIN prev p ON c.run = p.run AND c.node = p.node)
SELECT run, node, CAST(previous AS DECIMAL(38,20)) AS previous, CAST(current AS DECIMAL(38,20)) AS current,
       CAST(current - previous AS DECIMAL(38,20)) AS change FROM j
