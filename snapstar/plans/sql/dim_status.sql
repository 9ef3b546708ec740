-- dim_status: appended to warehouse_ctes.sql
SELECT member_id AS status_id, name AS status_name FROM dims WHERE dimension = 'status'
