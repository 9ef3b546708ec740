-- created_vs_resolved_trend: appended to warehouse_ctes.sql
, e AS (
  SELECT coalesce(submitted_day, DATE '1900-01-01') AS day, bug_id AS created, NULL AS resolved FROM nfd
  UNION ALL SELECT coalesce(updated_day, DATE '1900-01-01'), NULL, bug_id FROM nfd WHERE is_closed)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(DISTINCT created) AS bugs_created, count(DISTINCT resolved) AS bugs_resolved
FROM e GROUP BY ALL
