-- top_category: appended to warehouse_ctes.sql
, g AS (SELECT category_name, count(*) AS bugs FROM nfd WHERE is_current GROUP BY category_id, category_name)
SELECT coalesce(string_agg(category_name, ', ' ORDER BY category_name) FILTER (WHERE bugs = (SELECT max(bugs) FROM g)), '') AS top_category,
  coalesce((SELECT max(bugs) FROM g), 0) AS bugs
FROM g
