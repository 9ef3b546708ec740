-- correction_rate_by_version: appended to warehouse_ctes.sql
SELECT product_version_id AS version_id, product_version_name AS version_name,
  count(*) AS bugs_created, count(*) FILTER (WHERE is_resolved) AS bugs_resolved,
  count(*) FILTER (WHERE is_resolved) / count(*) AS correction_rate
FROM nfd WHERE is_current GROUP BY ALL
