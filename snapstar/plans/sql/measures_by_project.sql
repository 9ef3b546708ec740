-- measures_by_project: appended to warehouse_ctes.sql
SELECT project_id, project_name,
  count(*) FILTER (WHERE is_current) AS bugs_current,
  count(*) FILTER (WHERE is_current AND assignee_id <> 0) AS bugs_assigned,
  count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open,
  count(*) FILTER (WHERE is_current AND is_resolved) AS bugs_resolved,
  count(*) FILTER (WHERE is_current AND is_fixed) AS bugs_fixed,
  coalesce(count(*) FILTER (WHERE is_current AND is_resolved) / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS correction_rate,
  avg(days) FILTER (WHERE is_current AND is_fixed) AS avg_resolution_days,
  count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') AS always_reproducible
FROM nfd GROUP BY ALL
