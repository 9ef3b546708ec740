-- top_reporters: appended to warehouse_ctes.sql
SELECT * FROM (
  SELECT reporter_id AS user_id, reporter_name AS user_name, count(*) AS bugs_current,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM nfd WHERE is_current GROUP BY ALL
) WHERE rank <= 10
