-- release_quality_report: appended to warehouse_ctes.sql
, c AS (
  SELECT product_version_id AS version_id, count(*) AS created, count(*) FILTER (WHERE is_resolved) AS resolved,
    count(*) FILTER (WHERE is_fixed) AS fixed, avg(days) FILTER (WHERE is_fixed) AS mean_days
  FROM nfd WHERE is_current GROUP BY ALL),
x AS (SELECT fixed_version_id AS version_id, count(DISTINCT bug_id) AS fixed_in FROM nfd WHERE fixed_version_id <> 0 GROUP BY ALL)
SELECT d.member_id AS version_id, d.name AS version_name, coalesce(created, 0), coalesce(created - resolved, 0), coalesce(resolved, 0), coalesce(fixed, 0),
  coalesce(resolved / created, 0.0) AS correction_rate, mean_days, coalesce(fixed_in, 0)
FROM dims d LEFT JOIN c ON c.version_id = d.member_id LEFT JOIN x ON x.version_id = d.member_id
WHERE d.dimension = 'version' AND (created > 0 OR fixed_in > 0)
