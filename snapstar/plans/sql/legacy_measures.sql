-- legacy_measures: appended to warehouse_ctes.sql
SELECT
  count(DISTINCT bug_id) AS bugs_ever,
  count(*) FILTER (WHERE is_current AND NOT is_closed) AS bugs_not_closed,
  count(*) FILTER (WHERE is_current AND is_closed) AS bugs_closed,
  coalesce(count(*) FILTER (WHERE is_current AND NOT is_closed) / nullif(count(*) FILTER (WHERE is_current AND is_closed), 0), 0.0) AS open_closed_ratio,
  count(DISTINCT bug_id) FILTER (WHERE is_closed) AS resolved_ever
FROM nfd
