-- dim_version: appended to warehouse_ctes.sql
SELECT member_id AS version_id, name AS version_name FROM dims WHERE dimension = 'version'
