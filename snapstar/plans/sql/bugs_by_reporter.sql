-- bugs_by_reporter: appended to warehouse_ctes.sql
SELECT reporter_id AS user_id, reporter_name AS user_name,
  count(*) FILTER (WHERE is_current) AS bugs_current, count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open,
  count(DISTINCT bug_id) AS bugs_ever
FROM nfd GROUP BY ALL
