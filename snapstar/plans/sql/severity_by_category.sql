-- severity_by_category: appended to warehouse_ctes.sql
SELECT category_name, severity_name, count(*) AS bugs,
  count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS share,
  CAST(rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM nfd WHERE is_current GROUP BY category_id, category_name, severity_id, severity_name
