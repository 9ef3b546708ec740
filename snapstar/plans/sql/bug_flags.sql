-- bug_flags: appended to warehouse_ctes.sql
SELECT bug_id, 1 AS issue_count, status_key IN ('new', 'open') AS is_open, resolution_key = 'fixed' AS is_fixed,
  assignee_id <> 0 AS is_assigned, CAST(date_diff('day', submitted_day, updated_day) AS INTEGER) AS age_days,
  CASE WHEN resolution_key = 'fixed' THEN CAST(date_diff('day', submitted_day, updated_day) AS INTEGER) END AS days_to_resolution
FROM nfd WHERE is_current
