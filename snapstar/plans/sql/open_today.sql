-- open_today: appended to warehouse_ctes.sql
SELECT
  max(make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100)) AS as_of,
  count(*) FILTER (WHERE is_current AND NOT is_resolved) AS bugs_open,
  count(*) FILTER (WHERE is_current) AS bugs_current,
  coalesce(count(*) FILTER (WHERE is_current AND NOT is_resolved) / nullif(count(*) FILTER (WHERE is_current), 0), 0.0) AS open_share
FROM nfd
