-- created_by_week: appended to warehouse_ctes.sql
SELECT CAST(isoyear(w) AS INTEGER) AS iso_year, CAST(week(w) AS INTEGER) AS iso_week, w AS week_start, bugs_created, sum(bugs_created) OVER (ORDER BY w) AS bugs_created_to_date FROM (
  SELECT CAST(date_trunc('week', coalesce(submitted_day, DATE '1900-01-01')) AS DATE) AS w, count(*) AS bugs_created FROM nfd WHERE is_current GROUP BY ALL)
