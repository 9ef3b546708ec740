-- resolution_breakdown_override: appended to warehouse_ctes.sql
, t AS (
  SELECT count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open, count(*) FILTER (WHERE is_current AND is_resolved) AS bugs_resolved,
    count(*) FILTER (WHERE is_current AND is_fixed) AS bugs_fixed, count(*) FILTER (WHERE is_current AND is_resolved AND assignee_id <> 0) AS bugs_resolved_assigned,
    count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') AS always_reproducible
  FROM nfd)
SELECT resolution_id, resolution_name, count(*) AS bugs_current, t.* FROM nfd, t WHERE is_current GROUP BY ALL
