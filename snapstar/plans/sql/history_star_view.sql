-- history_star_view: appended to warehouse_ctes.sql
SELECT bug_id, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS valid_from,
  make_date(valid_to_id // 10000, valid_to_id // 100 % 100, valid_to_id % 100) AS valid_to, is_current,
  coalesce(submitted_day, DATE '1900-01-01') AS date_submitted, project_name, assignee_name, priority_name, severity_name, reproducibility_name,
  product_version_name, category_name, os_platform, os_name, os_version, resolution_name, summary
FROM nf
