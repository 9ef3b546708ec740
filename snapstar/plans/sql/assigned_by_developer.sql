-- assigned_by_developer: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name,
  count(*) FILTER (WHERE assignee_id <> 0) AS bugs_assigned, count(*) FILTER (WHERE NOT is_resolved) AS bugs_open,
  coalesce(count(*) FILTER (WHERE assignee_id <> 0) / nullif(sum(count(*) FILTER (WHERE assignee_id <> 0)) OVER (), 0), 0.0) AS share
FROM nfd WHERE is_current GROUP BY ALL
