-- new_export_discovery: appended to warehouse_ctes.sql
SELECT path, TRY_CAST(nullif(regexp_extract(path, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS snapshot_date, size_bytes, modified_at
FROM dump_listing WHERE contains(path, 'tracker-dump') AND ends_with(path, '.csv') AND path NOT IN (SELECT file_name FROM held_files)
