-- fixed_by_version: appended to warehouse_ctes.sql
, n AS (
  SELECT d.member_id AS version_id, d.name AS version_name,
    (SELECT count(*) FROM nfd WHERE is_current AND is_fixed AND product_version_id = d.member_id) AS bugs_fixed,
    (SELECT count(DISTINCT bug_id) FROM nfd WHERE fixed_version_id = d.member_id AND fixed_version_id <> 0) AS fixed_in_version
  FROM dims d WHERE d.dimension = 'version')
SELECT *, CAST(rank() OVER (ORDER BY bugs_fixed DESC) AS INTEGER) AS rank FROM n WHERE bugs_fixed > 0 OR fixed_in_version > 0
