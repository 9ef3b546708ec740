-- resolved_by_developer: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name, count(*) AS bugs_resolved,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM nfd WHERE is_current AND is_resolved AND assignee_id <> 0 GROUP BY ALL
