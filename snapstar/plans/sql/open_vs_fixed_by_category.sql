-- open_vs_fixed_by_category: appended to warehouse_ctes.sql
SELECT category_id, category_name,
  count(*) FILTER (WHERE NOT is_resolved) AS bugs_open, count(*) FILTER (WHERE is_fixed) AS bugs_fixed,
  coalesce(count(*) FILTER (WHERE NOT is_resolved) / nullif(count(*) FILTER (WHERE is_fixed), 0), 0.0) AS open_fixed_ratio
FROM nfd WHERE is_current GROUP BY ALL
