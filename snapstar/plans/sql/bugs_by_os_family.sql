-- bugs_by_os_family: appended to warehouse_ctes.sql
, fam AS (
  SELECT CASE WHEN os_name_key = 'unknown' THEN 'unknown'
    WHEN contains(os_name_key, 'windows') THEN 'windows'
    WHEN contains(os_name_key, 'mac') OR contains(os_name_key, 'os x') THEN 'macos'
    WHEN regexp_matches(os_name_key, 'linux|ubuntu|debian|fedora|opensuse|centos|mint|arch|suse|red hat') THEN 'linux'
    ELSE 'other' END AS family
  FROM nfd WHERE is_current)
SELECT family, count(*) AS bugs, count(*) / sum(count(*)) OVER () AS share FROM fam GROUP BY ALL
