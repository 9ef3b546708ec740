-- measures_for_slice: appended to warehouse_ctes.sql
SELECT count(*) AS bugs_current, count(*) FILTER (WHERE assignee_id <> 0) AS bugs_assigned, count(*) FILTER (WHERE NOT is_resolved) AS bugs_open,
  count(*) FILTER (WHERE is_resolved) AS bugs_resolved, count(*) FILTER (WHERE is_fixed) AS bugs_fixed,
  coalesce(count(*) FILTER (WHERE is_resolved) / nullif(count(*), 0), 0.0) AS correction_rate, avg(days) FILTER (WHERE is_fixed) AS avg_resolution_days
FROM nfd WHERE is_current AND year(submitted_day) = 2025 AND project_key IN ('core', 'plugins') AND severity_key <> 'feature'
