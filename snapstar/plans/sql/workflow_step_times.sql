-- workflow_step_times: appended to warehouse_ctes.sql
, v AS (
  SELECT bug_id, status_name, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS day,
    row_number() OVER (PARTITION BY bug_id ORDER BY valid_from_id) - row_number() OVER (PARTITION BY bug_id, status_id ORDER BY valid_from_id) AS run
  FROM nf WHERE status_id <> 0
),
s AS (SELECT bug_id, status_name, run, min(day) AS start FROM v GROUP BY ALL),
n AS (SELECT *, lead(start) OVER w AS next_start, lead(status_name) OVER w AS next_status FROM s WINDOW w AS (PARTITION BY bug_id ORDER BY start)),
e AS (SELECT make_date(max(valid_from_id) // 10000, max(valid_from_id) // 100 % 100, max(valid_from_id) % 100) AS last_day FROM fact),
d AS (SELECT n.*, date_diff('day', start, coalesce(next_start, last_day)) AS days FROM n, e)
SELECT status_name, next_status, count(*) AS stays, count(DISTINCT bug_id) AS bugs, avg(days) AS mean_days, max(days) AS max_days
FROM d GROUP BY status_name, next_status
