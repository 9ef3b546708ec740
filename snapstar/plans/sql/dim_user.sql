-- dim_user: appended to warehouse_ctes.sql
SELECT member_id AS user_id, name AS user_name FROM dims WHERE dimension = 'user'
