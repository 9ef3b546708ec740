-- bug_history_backfill: appended to warehouse_ctes.sql
SELECT * FROM fact
