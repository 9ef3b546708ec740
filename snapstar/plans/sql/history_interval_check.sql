-- history_interval_check: appended to warehouse_ctes.sql
, b AS (
  SELECT bug_id, is_current, make_date(valid_from_id // 10000, valid_from_id // 100 % 100, valid_from_id % 100) AS vf,
    CASE WHEN valid_to_id IS NULL THEN NULL ELSE make_date(valid_to_id // 10000, valid_to_id // 100 % 100, valid_to_id % 100) END AS vt
  FROM fact
), l AS (SELECT *, lag(vt) OVER w AS pvt, lag(vf) OVER w AS pvf FROM b WINDOW w AS (PARTITION BY bug_id ORDER BY vf)),
n AS (SELECT *, row_number() OVER (PARTITION BY bug_id ORDER BY vf, vt NULLS FIRST) AS i FROM b),
ov AS (SELECT x.bug_id, count(*) AS overlaps FROM n x JOIN n y ON x.bug_id = y.bug_id AND y.i > x.i AND (x.vt IS NULL OR y.vf <= x.vt) GROUP BY ALL)
SELECT l.bug_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows, min(vf) AS first_valid_from, max(vf) AS last_valid_from,
  count(*) FILTER (WHERE pvf IS NOT NULL AND (pvt IS NULL OR vf <> pvt + 1)) AS gaps, coalesce(max(ov.overlaps), 0) AS overlaps
FROM l LEFT JOIN ov USING (bug_id) GROUP BY l.bug_id
