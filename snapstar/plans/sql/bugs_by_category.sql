-- bugs_by_category: appended to warehouse_ctes.sql
SELECT category_id, category_name, count(*) AS bugs_created,
  count(*) / sum(count(*)) OVER () AS share,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM nfd WHERE is_current GROUP BY ALL
