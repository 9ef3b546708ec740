-- bugs_by_os: appended to warehouse_ctes.sql
, g AS (SELECT os_name_key, count(*) AS bugs FROM nfd WHERE is_current GROUP BY ALL)
SELECT CASE WHEN os_name_key = 'unknown' THEN 'Unknown' ELSE (SELECT min(os_name) FROM dim_os WHERE nk = os_name_key) END AS os_name,
  bugs, CAST(rank() OVER (ORDER BY bugs DESC) AS INTEGER) AS rank
FROM g
