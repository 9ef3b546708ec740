-- top_developer_by_year: appended to warehouse_ctes.sql
, y AS (SELECT *, CAST(coalesce(year(submitted_day), 1900) AS INTEGER) AS year FROM nfd),
c AS (
  SELECT year, assignee_name AS user_name, count(*) FILTER (WHERE is_current AND is_resolved) AS n, avg(days) FILTER (WHERE is_current AND is_fixed) AS d
  FROM y WHERE assignee_id <> 0 GROUP BY year, assignee_id, assignee_name),
w AS (SELECT * FROM c WHERE n > 0 AND d IS NOT NULL QUALIFY row_number() OVER (PARTITION BY year ORDER BY n DESC, d, user_name DESC) = 1)
SELECT year, coalesce(user_name || ' : ' || n || ' bugs (' || CAST(round(d, 1) AS DECIMAL(38, 1)) || ' d/bug)', 'Aucune donnée') AS summary, user_name, n AS bugs, d AS mean_days
FROM (SELECT DISTINCT year FROM y WHERE is_current) LEFT JOIN w USING (year)
