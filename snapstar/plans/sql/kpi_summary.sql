-- kpi_summary: appended to warehouse_ctes.sql
, fl AS (SELECT bug_id, 1 AS issue_count, status_key IN ('new', 'open') AS is_open, resolution_key = 'fixed' AS is_fixed,
  assignee_id <> 0 AS is_assigned, CAST(date_diff('day', submitted_day, updated_day) AS INTEGER) AS age_days,
  CASE WHEN resolution_key = 'fixed' THEN CAST(date_diff('day', submitted_day, updated_day) AS INTEGER) END AS days_to_resolution
FROM nfd WHERE is_current)
SELECT count(*) AS total_bugs, count(*) FILTER (WHERE is_fixed) AS fixed_bugs, count(*) FILTER (WHERE is_open) AS open_bugs,
  coalesce(count(*) FILTER (WHERE is_fixed) / nullif(count(*), 0), 0.0) * 100 AS fix_rate_pct,
  avg(days_to_resolution) AS mean_resolution_days,
  coalesce(count(*) FILTER (WHERE is_assigned) / nullif(count(*), 0), 0.0) * 100 AS assigned_rate_pct
FROM fl
