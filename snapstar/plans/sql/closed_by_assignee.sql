-- closed_by_assignee: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name,
  count(*) FILTER (WHERE is_closed) AS bugs_closed, count(*) AS bugs_current
FROM nfd WHERE is_current GROUP BY ALL
