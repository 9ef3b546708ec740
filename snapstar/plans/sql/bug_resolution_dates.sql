-- bug_resolution_dates: appended to warehouse_ctes.sql
, v AS (
  SELECT *, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS day FROM nf WHERE resolution_id <> 0
),
o AS (SELECT bug_id, max(day) AS open_until FROM v WHERE NOT is_resolved GROUP BY bug_id),
r AS (SELECT v.bug_id, min(v.day) AS resolved_on FROM v LEFT JOIN o ON o.bug_id = v.bug_id WHERE o.open_until IS NULL OR v.day > o.open_until GROUP BY v.bug_id),
l AS (SELECT bug_id, is_resolved, lag(is_resolved) OVER (PARTITION BY bug_id ORDER BY day) AS was FROM v),
t AS (SELECT bug_id, count(*) FILTER (WHERE was AND NOT is_resolved) AS times_reopened FROM l GROUP BY bug_id)
SELECT c.bug_id, c.resolution_name, o.open_until, r.resolved_on, t.times_reopened,
  CASE WHEN o.open_until IS NOT NULL THEN date_diff('day', c.submitted_day, r.resolved_on) END AS days_to_resolution
FROM v c JOIN r ON r.bug_id = c.bug_id JOIN t ON t.bug_id = c.bug_id LEFT JOIN o ON o.bug_id = c.bug_id
WHERE c.is_current AND c.is_resolved
