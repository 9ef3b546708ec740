-- current_bug_counts: appended to warehouse_ctes.sql
SELECT
  count(*) FILTER (WHERE is_current) AS bugs_current,
  count(*) FILTER (WHERE is_current AND assignee_id <> 0) AS bugs_assigned,
  count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open,
  count(*) FILTER (WHERE is_current AND is_resolved) AS bugs_resolved,
  count(*) AS history_rows,
  count(*) FILTER (WHERE is_current AND is_fixed) AS bugs_fixed,
  count(*) FILTER (WHERE is_current AND is_resolved AND assignee_id <> 0) AS bugs_resolved_assigned,
  coalesce(count(*) FILTER (WHERE is_current AND is_resolved) / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS correction_rate,
  count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') AS always_reproducible,
  coalesce(count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS always_ratio
FROM nfd
