-- staged_snapshot_rows: appended to warehouse_ctes.sql
SELECT * FROM staged
