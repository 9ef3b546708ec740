-- note_measures: appended to warehouse_ctes.sql
SELECT
  count(DISTINCT bug_id) FILTER (WHERE resolution_key = 'fixed') AS bugs_ever_fixed,
  count(*) FILTER (WHERE is_current) - count(*) FILTER (WHERE is_current AND resolution_key = 'fixed') AS bugs_unfixed,
  count(*) FILTER (WHERE is_current AND resolution_key = 'reopened') AS bugs_reopened
FROM nfd
