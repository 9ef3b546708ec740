-- version_fix_ratio: appended to warehouse_ctes.sql
, fx AS (SELECT fixed_version_id AS version_id, count(DISTINCT bug_id) AS fixed_in FROM nfd WHERE fixed_version_id <> 0 GROUP BY ALL),
rp AS (SELECT product_version_id AS version_id, count(DISTINCT bug_id) AS reported_against FROM nfd WHERE product_version_id <> 0 GROUP BY ALL)
SELECT d.member_id AS version_id, d.name AS version_name, coalesce(fixed_in, 0) AS fixed_in, coalesce(reported_against, 0) AS reported_against,
  coalesce(coalesce(fixed_in, 0) / nullif(coalesce(reported_against, 0), 0), 0.0) AS fix_ratio
FROM fx FULL JOIN rp USING (version_id) JOIN dims d ON d.dimension = 'version' AND d.member_id = version_id
