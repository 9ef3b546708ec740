-- resolution_time_by_developer: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name,
  count(*) AS fixed_bugs, count(days) AS rows_used, avg(days) AS avg_resolution_days
FROM nfd WHERE is_current AND is_fixed GROUP BY ALL
