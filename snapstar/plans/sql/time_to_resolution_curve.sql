-- time_to_resolution_curve: appended to warehouse_ctes.sql
, v AS (SELECT *, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS day FROM nf WHERE resolution_id <> 0),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY day) = 1),
e AS (SELECT bug_id, min(day) FILTER (WHERE is_resolved) AS done, max(day) AS last FROM v GROUP BY bug_id),
b AS (
  SELECT o.severity_id, o.severity_name, date_diff('day', o.submitted_day, o.day) AS entry, date_diff('day', o.submitted_day, coalesce(e.done, e.last)) AS leave, e.done IS NOT NULL AS done
  FROM o JOIN e ON e.bug_id = o.bug_id WHERE NOT o.is_resolved AND o.submitted_day <= o.day
),
a AS (SELECT severity_id, severity_name, leave AS age, count(*) AS resolved FROM b WHERE done GROUP BY ALL),
r AS (SELECT a.*, (SELECT count(*) FROM b WHERE b.severity_id = a.severity_id AND b.entry < a.age AND a.age <= b.leave) AS at_risk FROM a)
SELECT severity_id, severity_name, age, at_risk, resolved, product(1 - resolved / at_risk) OVER (PARTITION BY severity_id ORDER BY age) FROM r
