-- always_reproducible_share: appended to warehouse_ctes.sql
SELECT
  count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') AS always_reproducible,
  count(*) FILTER (WHERE is_current) AS bugs_current,
  coalesce(count(DISTINCT bug_id) FILTER (WHERE reproducibility_key = 'always') / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS always_ratio
FROM nfd
