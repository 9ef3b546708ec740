-- snapshot_delta_counts: appended to warehouse_ctes.sql
, days AS (SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT snapshot_date FROM staged WHERE snapshot_date IS NOT NULL)),
pres AS (SELECT DISTINCT k.bug_id, d.idx FROM kept k JOIN days d USING (snapshot_date)),
p2 AS (SELECT *, lag(idx) OVER (PARTITION BY bug_id ORDER BY idx) AS prv, lead(idx) OVER (PARTITION BY bug_id ORDER BY idx) AS nxt FROM pres),
t AS (SELECT idx, count(*) AS bugs_present, count(*) FILTER (WHERE prv IS NULL) AS bugs_new, count(*) FILTER (WHERE prv < idx - 1) AS bugs_returning FROM p2 GROUP BY idx),
m AS (SELECT idx + 1 AS idx, count(*) AS bugs_missing FROM p2 WHERE idx + 1 < (SELECT count(*) FROM days) AND (nxt IS NULL OR nxt > idx + 1) GROUP BY ALL)
SELECT d.snapshot_date, coalesce(bugs_present, 0) AS bugs_present, coalesce(bugs_new, 0) AS bugs_new, coalesce(bugs_returning, 0) AS bugs_returning,
  coalesce(bugs_missing, 0) AS bugs_missing, sum(coalesce(bugs_new, 0)) OVER (ORDER BY d.idx) AS bugs_known
FROM days d LEFT JOIN t USING (idx) LEFT JOIN m USING (idx)
