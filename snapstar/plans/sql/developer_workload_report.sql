-- developer_workload_report: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name, count(*) FILTER (WHERE is_current) AS bugs_assigned,
  count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open, count(*) FILTER (WHERE is_current AND is_resolved) AS bugs_resolved,
  count(*) FILTER (WHERE is_current AND is_fixed) AS bugs_fixed, avg(days) FILTER (WHERE is_current AND is_fixed) AS avg_resolution_days,
  count(DISTINCT bug_id) FILTER (WHERE resolution_key = 'fixed') AS bugs_ever_fixed
FROM nfd WHERE assignee_id <> 0 GROUP BY ALL
