-- current_bug_state: appended to warehouse_ctes.sql
SELECT bug_id, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS valid_from, reporter_name, assignee_name, project_name,
  priority_name, severity_name, reproducibility_name, product_version_name, fixed_version_name, category_name, os_name,
  view_status_name, status_name, resolution_name, submitted_day, updated_day, summary
FROM nf WHERE is_current
