-- created_over_time: appended to warehouse_ctes.sql
SELECT year, month, bugs_created, sum(bugs_created) OVER (ORDER BY year, month) AS bugs_created_to_date FROM (
  SELECT CAST(coalesce(year(submitted_day), 1900) AS INTEGER) AS year, CAST(coalesce(month(submitted_day), 1) AS INTEGER) AS month, count(*) AS bugs_created
  FROM nfd WHERE is_current GROUP BY ALL)
