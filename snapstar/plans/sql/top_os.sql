-- top_os: appended to warehouse_ctes.sql
, g AS (
  SELECT os_name_key, count(*) AS rows FROM nfd WHERE os_name_key NOT IN ('unknown', '') GROUP BY ALL
), shown AS (SELECT nk, min(os_name) AS os_name FROM dim_os GROUP BY ALL)
SELECT coalesce(string_agg(s.os_name, '' ORDER BY s.os_name) FILTER (WHERE g.rows = (SELECT max(rows) FROM g)), '') AS top_os,
  coalesce((SELECT max(rows) FROM g), 0) AS rows
FROM g JOIN shown s ON s.nk = g.os_name_key
