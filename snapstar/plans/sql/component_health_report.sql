-- component_health_report: appended to warehouse_ctes.sql
, s AS (
  SELECT category_id, severity_name AS top_severity FROM nfd WHERE is_current GROUP BY category_id, severity_name
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, severity_name) = 1)
SELECT category_id, category_name, count(*) AS bugs_current, count(*) FILTER (WHERE NOT is_resolved) AS bugs_open, count(*) FILTER (WHERE is_fixed) AS bugs_fixed,
  count(*) FILTER (WHERE resolution_key = 'reopened') AS bugs_reopened,
  coalesce(count(*) FILTER (WHERE NOT is_resolved) / nullif(count(*) FILTER (WHERE is_fixed), 0), 0.0) AS open_fixed_ratio,
  avg(days) FILTER (WHERE is_fixed) AS avg_resolution_days, top_severity
FROM nfd JOIN s USING (category_id) WHERE is_current GROUP BY ALL
