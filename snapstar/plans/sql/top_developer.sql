-- top_developer: appended to warehouse_ctes.sql
, c AS (
  SELECT assignee_name AS user_name, count(*) FILTER (WHERE is_current AND is_resolved) AS n, avg(days) FILTER (WHERE is_current AND is_fixed) AS d
  FROM nfd WHERE assignee_id <> 0 GROUP BY assignee_id, assignee_name
), w AS (SELECT * FROM c WHERE n > 0 AND d IS NOT NULL ORDER BY n DESC, d ASC, user_name DESC LIMIT 1)
SELECT coalesce((SELECT user_name || ' : ' || n || ' bugs (' || CAST(round(d, 1) AS DECIMAL(38, 1)) || ' d/bug)' FROM w), 'Aucune donnée') AS summary,
  (SELECT user_name FROM w) AS user_name, (SELECT n FROM w) AS bugs, (SELECT d FROM w) AS mean_days
