-- The warehouse built from raw export lines, as common table expressions.
-- Every report query appends its own SELECT to this prefix.
WITH cleaned AS (
  SELECT
    bug_id,
    TRY_CAST(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS snapshot_date,
    coalesce(CASE WHEN project IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project END, 'Unknown') AS project,
    coalesce(CASE WHEN reporter IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reporter END, 'Unknown') AS reporter,
    coalesce(CASE WHEN assignee IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE assignee END, 'Unknown') AS assignee,
    lower(coalesce(CASE WHEN priority IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE priority END, 'Unknown')) AS priority,
    lower(coalesce(CASE WHEN severity IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE severity END, 'Unknown')) AS severity,
    lower(coalesce(CASE WHEN reproducibility IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reproducibility END, 'Unknown')) AS reproducibility,
    coalesce(CASE WHEN product_version IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_version END, 'Unknown') AS product_version,
    coalesce(CASE WHEN fixed_version IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fixed_version END, 'Unknown') AS fixed_version,
    lower(coalesce(CASE WHEN category IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END, 'Unknown')) AS category,
    coalesce(CASE WHEN os_platform IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE os_platform END, 'Unknown') AS os_platform,
    coalesce(CASE WHEN os_name IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE os_name END, 'Unknown') AS os_name,
    coalesce(CASE WHEN os_version IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE os_version END, 'Unknown') AS os_version,
    lower(coalesce(CASE WHEN view_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE view_status END, 'Unknown')) AS view_status,
    lower(coalesce(CASE WHEN status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END, 'Unknown')) AS status,
    lower(coalesce(CASE WHEN resolution IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resolution END, 'Unknown')) AS resolution,
    coalesce(CASE WHEN summary IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE summary END, 'Unknown') AS summary,
    CASE WHEN regexp_full_match(date_submitted, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?') THEN TRY_CAST(date_submitted AS TIMESTAMP) END AS date_submitted,
    CASE WHEN regexp_full_match(date_updated, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?') THEN TRY_CAST(date_updated AS TIMESTAMP) END AS date_updated
  FROM bug_dump_rows
),
staged AS (SELECT DISTINCT * FROM cleaned),
grp AS (
  SELECT bug_id, snapshot_date, count(*) AS n_rows,
    bool_or(length(project) > 255) AS l_project,
    bool_or(length(reporter) > 100) AS l_reporter,
    bool_or(length(assignee) > 100) AS l_assignee,
    bool_or(length(priority) > 50) AS l_priority,
    bool_or(length(severity) > 50) AS l_severity,
    bool_or(length(reproducibility) > 100) AS l_reproducibility,
    bool_or(length(product_version) > 100) AS l_product_version,
    bool_or(length(fixed_version) > 100) AS l_fixed_version,
    bool_or(length(category) > 100) AS l_category,
    bool_or(length(os_platform) > 100) AS l_os_platform,
    bool_or(length(os_name) > 100) AS l_os_name,
    bool_or(length(os_version) > 100) AS l_os_version,
    bool_or(length(view_status) > 50) AS l_view_status,
    bool_or(length(status) > 50) AS l_status,
    bool_or(length(resolution) > 50) AS l_resolution,
    bool_or(length(summary) > 500) AS l_summary
  FROM staged GROUP BY bug_id, snapshot_date
),
report AS (
  SELECT bug_id, snapshot_date, 'duplicate_key' AS rule, n_rows, '' AS bad_columns FROM grp WHERE n_rows > 1
  UNION ALL
  SELECT bug_id, snapshot_date, 'too_long' AS rule, n_rows, concat_ws(',', CASE WHEN l_project THEN 'project' END, CASE WHEN l_reporter THEN 'reporter' END, CASE WHEN l_assignee THEN 'assignee' END, CASE WHEN l_priority THEN 'priority' END, CASE WHEN l_severity THEN 'severity' END, CASE WHEN l_reproducibility THEN 'reproducibility' END, CASE WHEN l_product_version THEN 'product_version' END, CASE WHEN l_fixed_version THEN 'fixed_version' END, CASE WHEN l_category THEN 'category' END, CASE WHEN l_os_platform THEN 'os_platform' END, CASE WHEN l_os_name THEN 'os_name' END, CASE WHEN l_os_version THEN 'os_version' END, CASE WHEN l_view_status THEN 'view_status' END, CASE WHEN l_status THEN 'status' END, CASE WHEN l_resolution THEN 'resolution' END, CASE WHEN l_summary THEN 'summary' END) AS bad_columns
  FROM grp WHERE l_project OR l_reporter OR l_assignee OR l_priority OR l_severity OR l_reproducibility OR l_product_version OR l_fixed_version OR l_category OR l_os_platform OR l_os_name OR l_os_version OR l_view_status OR l_status OR l_resolution OR l_summary
),
kept AS (
  SELECT s.* FROM staged s
  WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.bug_id = s.bug_id AND r.snapshot_date = s.snapshot_date)
),
pairs AS (
    SELECT snapshot_date, 'project' AS dimension, project AS value FROM kept
    UNION ALL SELECT snapshot_date, 'priority' AS dimension, priority AS value FROM kept
    UNION ALL SELECT snapshot_date, 'severity' AS dimension, severity AS value FROM kept
    UNION ALL SELECT snapshot_date, 'reproducibility' AS dimension, reproducibility AS value FROM kept
    UNION ALL SELECT snapshot_date, 'category' AS dimension, category AS value FROM kept
    UNION ALL SELECT snapshot_date, 'user' AS dimension, reporter AS value FROM kept
    UNION ALL SELECT snapshot_date, 'user' AS dimension, assignee AS value FROM kept
    UNION ALL SELECT snapshot_date, 'version' AS dimension, product_version AS value FROM kept
    UNION ALL SELECT snapshot_date, 'version' AS dimension, fixed_version AS value FROM kept
    UNION ALL SELECT snapshot_date, 'status' AS dimension, view_status AS value FROM kept
    UNION ALL SELECT snapshot_date, 'status' AS dimension, status AS value FROM kept
    UNION ALL SELECT snapshot_date, 'status' AS dimension, resolution AS value FROM kept
),
keyed_pairs AS (SELECT *, rtrim(lower(value), ' ') AS match_key FROM pairs WHERE rtrim(lower(value), ' ') <> 'unknown'),
firsts AS (SELECT dimension, match_key, min(snapshot_date) AS first_date FROM keyed_pairs GROUP BY ALL),
named AS (
  SELECT f.dimension, f.match_key, f.first_date, min(p.value) AS name
  FROM firsts f JOIN keyed_pairs p
    ON p.dimension = f.dimension AND p.match_key = f.match_key AND p.snapshot_date = f.first_date
  GROUP BY ALL
),
members AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY first_date, match_key) AS member_id FROM named
),
dims AS (
  SELECT dimension, member_id, name FROM members
  UNION ALL
  SELECT d, 0, 'Unknown' FROM (VALUES ('project'), ('priority'), ('severity'), ('reproducibility'), ('category'), ('user'), ('version'), ('status')) t(d)
),
os_rows AS (
  SELECT snapshot_date, os_platform, os_name, os_version,
    rtrim(lower(os_platform), ' ') AS pk, rtrim(lower(os_name), ' ') AS nk, rtrim(lower(os_version), ' ') AS vk
  FROM kept
),
os_firsts AS (
  SELECT pk, nk, vk, min(snapshot_date) AS first_date FROM os_rows
  WHERE NOT (pk = 'unknown' AND nk = 'unknown' AND vk = 'unknown') GROUP BY ALL
),
os_named AS (
  SELECT f.pk, f.nk, f.vk, f.first_date, min(o.os_platform) AS os_platform, min(o.os_name) AS os_name, min(o.os_version) AS os_version
  FROM os_firsts f JOIN os_rows o ON o.pk = f.pk AND o.nk = f.nk AND o.vk = f.vk AND o.snapshot_date = f.first_date
  GROUP BY ALL
),
os_members AS (SELECT *, row_number() OVER (ORDER BY first_date, pk, nk, vk) AS os_id FROM os_named),
dim_os AS (
  SELECT os_id, os_platform, os_name, os_version, pk, nk, vk FROM os_members
  UNION ALL SELECT 0, 'Unknown', 'Unknown', 'Unknown', 'unknown', 'unknown', 'unknown'
),
calendar AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(date_submitted AS DATE) AS d FROM kept UNION ALL
    SELECT CAST(date_updated AS DATE) FROM kept UNION ALL
    SELECT snapshot_date FROM kept UNION ALL
    SELECT snapshot_date - 1 FROM kept
  ) WHERE d IS NOT NULL
),
dim_calendar AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date,
    CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
  FROM calendar
  UNION ALL SELECT 0, DATE '1900-01-01', 1, 1, 1900
),
sequenced AS (
  SELECT k.*, lead(snapshot_date) OVER (PARTITION BY bug_id ORDER BY snapshot_date) AS next_day FROM kept k
),
fact AS (
  SELECT
    CAST(year(k.snapshot_date) * 10000 + month(k.snapshot_date) * 100 + day(k.snapshot_date) AS BIGINT) * 10000000000 + k.bug_id AS bug_fact_key,
    k.bug_id,
    CAST(year(k.snapshot_date) * 10000 + month(k.snapshot_date) * 100 + day(k.snapshot_date) AS INTEGER) AS valid_from_id,
    CAST(year(k.next_day - 1) * 10000 + month(k.next_day - 1) * 100 + day(k.next_day - 1) AS INTEGER) AS valid_to_id,
    k.next_day IS NULL AS is_current,
    k.summary,
    CAST(coalesce(year(k.date_submitted) * 10000 + month(k.date_submitted) * 100 + day(k.date_submitted), 0) AS INTEGER) AS date_submitted_id,
    CAST(coalesce(year(k.date_updated) * 10000 + month(k.date_updated) * 100 + day(k.date_updated), 0) AS INTEGER) AS date_updated_id,
    coalesce(m_project.member_id, 0) AS project_id,
    coalesce(m_reporter.member_id, 0) AS reporter_id,
    coalesce(m_assignee.member_id, 0) AS assignee_id,
    coalesce(m_priority.member_id, 0) AS priority_id,
    coalesce(m_severity.member_id, 0) AS severity_id,
    coalesce(m_reproducibility.member_id, 0) AS reproducibility_id,
    coalesce(m_product_version.member_id, 0) AS product_version_id,
    coalesce(m_fixed_version.member_id, 0) AS fixed_version_id,
    coalesce(m_category.member_id, 0) AS category_id,
    coalesce(o.os_id, 0) AS os_id,
    coalesce(m_view_status.member_id, 0) AS view_status_id,
    coalesce(m_status.member_id, 0) AS status_id,
    coalesce(m_resolution.member_id, 0) AS resolution_id
  FROM sequenced k
  LEFT JOIN members m_project ON m_project.dimension = 'project' AND m_project.match_key = rtrim(lower(k.project), ' ')
  LEFT JOIN members m_reporter ON m_reporter.dimension = 'user' AND m_reporter.match_key = rtrim(lower(k.reporter), ' ')
  LEFT JOIN members m_assignee ON m_assignee.dimension = 'user' AND m_assignee.match_key = rtrim(lower(k.assignee), ' ')
  LEFT JOIN members m_priority ON m_priority.dimension = 'priority' AND m_priority.match_key = rtrim(lower(k.priority), ' ')
  LEFT JOIN members m_severity ON m_severity.dimension = 'severity' AND m_severity.match_key = rtrim(lower(k.severity), ' ')
  LEFT JOIN members m_reproducibility ON m_reproducibility.dimension = 'reproducibility' AND m_reproducibility.match_key = rtrim(lower(k.reproducibility), ' ')
  LEFT JOIN members m_product_version ON m_product_version.dimension = 'version' AND m_product_version.match_key = rtrim(lower(k.product_version), ' ')
  LEFT JOIN members m_fixed_version ON m_fixed_version.dimension = 'version' AND m_fixed_version.match_key = rtrim(lower(k.fixed_version), ' ')
  LEFT JOIN members m_category ON m_category.dimension = 'category' AND m_category.match_key = rtrim(lower(k.category), ' ')
  LEFT JOIN members m_view_status ON m_view_status.dimension = 'status' AND m_view_status.match_key = rtrim(lower(k.view_status), ' ')
  LEFT JOIN members m_status ON m_status.dimension = 'status' AND m_status.match_key = rtrim(lower(k.status), ' ')
  LEFT JOIN members m_resolution ON m_resolution.dimension = 'status' AND m_resolution.match_key = rtrim(lower(k.resolution), ' ')
  LEFT JOIN os_members o ON o.pk = rtrim(lower(k.os_platform), ' ') AND o.nk = rtrim(lower(k.os_name), ' ') AND o.vk = rtrim(lower(k.os_version), ' ')
),
nf AS (
  SELECT f.*,
    n_project.name AS project_name, rtrim(lower(n_project.name), ' ') AS project_key,
    n_reporter.name AS reporter_name, rtrim(lower(n_reporter.name), ' ') AS reporter_key,
    n_assignee.name AS assignee_name, rtrim(lower(n_assignee.name), ' ') AS assignee_key,
    n_priority.name AS priority_name, rtrim(lower(n_priority.name), ' ') AS priority_key,
    n_severity.name AS severity_name, rtrim(lower(n_severity.name), ' ') AS severity_key,
    n_reproducibility.name AS reproducibility_name, rtrim(lower(n_reproducibility.name), ' ') AS reproducibility_key,
    n_product_version.name AS product_version_name, rtrim(lower(n_product_version.name), ' ') AS product_version_key,
    n_fixed_version.name AS fixed_version_name, rtrim(lower(n_fixed_version.name), ' ') AS fixed_version_key,
    n_category.name AS category_name, rtrim(lower(n_category.name), ' ') AS category_key,
    n_view_status.name AS view_status_name, rtrim(lower(n_view_status.name), ' ') AS view_status_key,
    n_status.name AS status_name, rtrim(lower(n_status.name), ' ') AS status_key,
    n_resolution.name AS resolution_name, rtrim(lower(n_resolution.name), ' ') AS resolution_key,
    os.os_platform, os.os_name, os.os_version, os.nk AS os_name_key,
    CASE WHEN f.date_submitted_id = 0 THEN NULL ELSE make_date(f.date_submitted_id // 10000, f.date_submitted_id // 100 % 100, f.date_submitted_id % 100) END AS submitted_day,
    CASE WHEN f.date_updated_id = 0 THEN NULL ELSE make_date(f.date_updated_id // 10000, f.date_updated_id // 100 % 100, f.date_updated_id % 100) END AS updated_day,
    f.resolution_id IS NOT NULL AND rtrim(lower(n_resolution.name), ' ') IN ('fixed', 'resolved', 'won''t fix', 'unable to reproduce', 'no change required') AS is_resolved,
    rtrim(lower(n_resolution.name), ' ') IN ('fixed', 'resolved') AS is_fixed,
    rtrim(lower(n_resolution.name), ' ') IN ('fixed', 'closed', 'resolved', 'verified') AS is_closed
  FROM fact f
  JOIN dims n_project ON n_project.dimension = 'project' AND n_project.member_id = f.project_id
  JOIN dims n_reporter ON n_reporter.dimension = 'user' AND n_reporter.member_id = f.reporter_id
  JOIN dims n_assignee ON n_assignee.dimension = 'user' AND n_assignee.member_id = f.assignee_id
  JOIN dims n_priority ON n_priority.dimension = 'priority' AND n_priority.member_id = f.priority_id
  JOIN dims n_severity ON n_severity.dimension = 'severity' AND n_severity.member_id = f.severity_id
  JOIN dims n_reproducibility ON n_reproducibility.dimension = 'reproducibility' AND n_reproducibility.member_id = f.reproducibility_id
  JOIN dims n_product_version ON n_product_version.dimension = 'version' AND n_product_version.member_id = f.product_version_id
  JOIN dims n_fixed_version ON n_fixed_version.dimension = 'version' AND n_fixed_version.member_id = f.fixed_version_id
  JOIN dims n_category ON n_category.dimension = 'category' AND n_category.member_id = f.category_id
  JOIN dims n_view_status ON n_view_status.dimension = 'status' AND n_view_status.member_id = f.view_status_id
  JOIN dims n_status ON n_status.dimension = 'status' AND n_status.member_id = f.status_id
  JOIN dims n_resolution ON n_resolution.dimension = 'status' AND n_resolution.member_id = f.resolution_id
  JOIN dim_os os ON os.os_id = f.os_id
),
nfd AS (
  SELECT *,
    CASE WHEN submitted_day IS NOT NULL AND updated_day IS NOT NULL AND updated_day >= submitted_day
         THEN greatest(date_diff('day', submitted_day, updated_day), 1) END AS days
  FROM nf
)
