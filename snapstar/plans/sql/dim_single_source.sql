-- dim_single_source: appended to warehouse_ctes.sql
SELECT dimension, member_id, name FROM dims WHERE dimension IN ('project', 'priority', 'severity', 'reproducibility', 'category')
