-- bugs_by_version: appended to warehouse_ctes.sql
SELECT product_version_id AS version_id, product_version_name AS version_name, count(*) AS bugs_created,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM nfd WHERE is_current GROUP BY ALL
