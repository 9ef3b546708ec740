-- unknown_key_shares: appended to warehouse_ctes.sql
, u AS (
  UNPIVOT (SELECT is_current, date_submitted_id AS date_submitted, date_updated_id AS date_updated, project_id AS project, reporter_id AS reporter,
      assignee_id AS assignee, priority_id AS priority, severity_id AS severity, reproducibility_id AS reproducibility, product_version_id AS product_version,
      fixed_version_id AS fixed_version, category_id AS category, os_id AS os, view_status_id AS view_status, status_id AS status, resolution_id AS resolution FROM fact)
  ON COLUMNS(* EXCLUDE (is_current)) INTO NAME role VALUE k)
SELECT role, count(*) FILTER (WHERE k = 0) AS unknown_rows, count(*) FILTER (WHERE k = 0 AND is_current) AS unknown_current,
  coalesce(count(*) FILTER (WHERE k = 0 AND is_current) / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS current_share
FROM u GROUP BY role
