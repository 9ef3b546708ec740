-- ever_fixed_by_assignee: appended to warehouse_ctes.sql
SELECT assignee_id AS user_id, assignee_name AS user_name, count(DISTINCT bug_id) AS bugs_ever_fixed
FROM nfd WHERE resolution_key = 'fixed' GROUP BY ALL
