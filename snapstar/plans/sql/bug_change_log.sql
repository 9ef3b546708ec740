-- bug_change_log: appended to warehouse_ctes.sql
, v AS (
  SELECT *, os_platform || ' / ' || os_name || ' / ' || os_version AS os_label,
    make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS day,
    row_number() OVER (PARTITION BY bug_id ORDER BY valid_from_id) AS i
  FROM nf
),
d AS (
  SELECT a.bug_id, a.day AS changed_on, b.day AS previous_on, u.*
  FROM v a JOIN v b ON a.bug_id = b.bug_id AND a.i = b.i + 1,
  LATERAL (VALUES
    ('project', a.project_id <> b.project_id, b.project_name, a.project_name),
    ('reporter', a.reporter_id <> b.reporter_id, b.reporter_name, a.reporter_name),
    ('assignee', a.assignee_id <> b.assignee_id, b.assignee_name, a.assignee_name),
    ('priority', a.priority_id <> b.priority_id, b.priority_name, a.priority_name),
    ('severity', a.severity_id <> b.severity_id, b.severity_name, a.severity_name),
    ('reproducibility', a.reproducibility_id <> b.reproducibility_id, b.reproducibility_name, a.reproducibility_name),
    ('product_version', a.product_version_id <> b.product_version_id, b.product_version_name, a.product_version_name),
    ('fixed_version', a.fixed_version_id <> b.fixed_version_id, b.fixed_version_name, a.fixed_version_name),
    ('category', a.category_id <> b.category_id, b.category_name, a.category_name),
    ('os', a.os_id <> b.os_id, b.os_label, a.os_label),
    ('view_status', a.view_status_id <> b.view_status_id, b.view_status_name, a.view_status_name),
    ('status', a.status_id <> b.status_id, b.status_name, a.status_name),
    ('resolution', a.resolution_id <> b.resolution_id, b.resolution_name, a.resolution_name),
    ('summary', a.summary <> b.summary, b.summary, a.summary)
  ) u(attribute, differs, old_value, new_value)
)
SELECT bug_id, changed_on, attribute, previous_on, old_value, new_value FROM d WHERE differs
