-- duplicate_candidates: appended to warehouse_ctes.sql
, b AS (
  SELECT bug_id, summary, resolution_name, list_distinct(regexp_extract_all(lower(summary), '[\p{L}\p{M}\p{Nd}]+')) AS words,
    valid_from_id = (SELECT max(valid_from_id) FROM fact) AND bug_id NOT IN (SELECT bug_id FROM fact WHERE NOT is_current) AS is_new
  FROM nf WHERE is_current AND summary <> 'Unknown'
),
p AS (
  SELECT n.bug_id, k.bug_id AS candidate_id, len(list_intersect(n.words, k.words)) AS common,
    common / (len(n.words) + len(k.words) - common) AS similarity, k.summary, k.resolution_name
  FROM b n JOIN b k ON n.is_new AND NOT k.is_new AND list_has_any(n.words, k.words)
)
SELECT bug_id, CAST(row_number() OVER (PARTITION BY bug_id ORDER BY similarity DESC, candidate_id) AS INTEGER) AS rank, candidate_id, similarity, summary, resolution_name
FROM p QUALIFY rank <= 3
