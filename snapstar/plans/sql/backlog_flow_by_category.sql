-- backlog_flow_by_category: appended to warehouse_ctes.sql
, d AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous FROM (SELECT DISTINCT snapshot_date AS day FROM staged WHERE snapshot_date IS NOT NULL)),
s AS (
  SELECT d.day, d.previous, nf.bug_id, nf.category_id, NOT nf.is_resolved AS is_open
  FROM d JOIN nf ON nf.valid_from_id <= year(d.day) * 10000 + month(d.day) * 100 + day(d.day)
    AND (nf.valid_to_id IS NULL OR nf.valid_to_id >= year(d.day) * 10000 + month(d.day) * 100 + day(d.day))
),
p AS (
  SELECT n.day, n.category_id AS c, n.is_open AS o, b.category_id AS bc, coalesce(b.is_open, false) AS bo, b.bug_id IS NULL AS fresh
  FROM s n LEFT JOIN s b ON b.bug_id = n.bug_id AND b.day = n.previous
),
f AS (
  SELECT day, c AS category_id, 0 AS open_before, CAST(fresh AS INT) AS opened, CAST(NOT fresh AND NOT bo AS INT) AS reopened, CAST(bo AND bc <> c AS INT) AS moved_in,
    0 AS resolved, 0 AS moved_out, 1 AS open_after FROM p WHERE o
  UNION ALL
  SELECT day, bc, 1, 0, 0, 0, CAST(NOT o AS INT), CAST(o AND bc <> c AS INT), 0 FROM p WHERE bo
)
SELECT f.day, f.category_id, n.name, sum(open_before), sum(opened), sum(reopened), sum(coalesce(moved_in, 0)), sum(resolved), sum(moved_out), sum(open_after)
FROM f JOIN dims n ON n.dimension = 'category' AND n.member_id = f.category_id GROUP BY ALL
