-- dim_os: appended to warehouse_ctes.sql
SELECT os_id, os_platform, os_name, os_version FROM dim_os
