-- measures_by_roles: appended to warehouse_ctes.sql
, y AS (SELECT * FROM nfd WHERE coalesce(year(submitted_day), 1900) = 2025),
b AS (
  SELECT product_version_id, product_version_name, reproducibility_id, reproducibility_name,
    count(*) FILTER (WHERE is_current) AS bugs_current,
    count(*) FILTER (WHERE is_current AND assignee_id <> 0) AS bugs_assigned,
    count(*) AS history_rows,
    avg(days) FILTER (WHERE is_current AND is_fixed) AS avg_resolution_days
  FROM y WHERE resolution_key <> 'duplicate' GROUP BY ALL
),
r AS (
  SELECT product_version_id, reproducibility_id,
    count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open,
    count(*) FILTER (WHERE is_current AND is_resolved) AS bugs_resolved,
    count(*) FILTER (WHERE is_current AND is_fixed) AS bugs_fixed
  FROM y GROUP BY ALL
),
a AS (
  SELECT product_version_id, count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') AS always_reproducible
  FROM y WHERE resolution_key <> 'duplicate' GROUP BY ALL
)
SELECT b.product_version_id, b.product_version_name, b.reproducibility_id, b.reproducibility_name,
  bugs_current, bugs_assigned, bugs_open, bugs_resolved, bugs_fixed, history_rows,
  bugs_resolved / bugs_current AS correction_rate, always_reproducible, always_reproducible / bugs_current AS always_ratio, avg_resolution_days
FROM b JOIN r ON r.product_version_id = b.product_version_id AND r.reproducibility_id = b.reproducibility_id
JOIN a ON a.product_version_id = b.product_version_id
WHERE bugs_current > 0
