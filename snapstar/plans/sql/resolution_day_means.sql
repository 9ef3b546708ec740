-- resolution_day_means: appended to warehouse_ctes.sql
SELECT
  avg(days) FILTER (WHERE is_current AND is_fixed) AS avg_resolution_days,
  count(days) FILTER (WHERE is_current AND is_fixed) AS fixed_rows_used,
  avg(date_diff('day', submitted_day, updated_day)) FILTER (WHERE is_current AND is_closed) AS avg_resolution_days_raw,
  count(date_diff('day', submitted_day, updated_day)) FILTER (WHERE is_current AND is_closed) AS closed_rows_used
FROM nfd
