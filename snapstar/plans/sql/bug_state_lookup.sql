-- bug_state_lookup: appended to warehouse_ctes.sql
, q AS (SELECT DISTINCT bug_id, CAST(date_updated AS DATE) AS asked_on FROM staged WHERE date_updated IS NOT NULL),
v AS (SELECT *, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS day FROM nf)
SELECT q.bug_id, q.asked_on, v.day, v.status_name, v.resolution_name, v.assignee_name
FROM q LEFT JOIN v ON v.bug_id = q.bug_id AND v.day <= q.asked_on
  AND (v.valid_to_id IS NULL OR v.valid_to_id >= year(q.asked_on) * 10000 + month(q.asked_on) * 100 + day(q.asked_on))
