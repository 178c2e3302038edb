SELECT line_id, CAST(0 AS INTEGER) AS pos, status AS reason, line AS raw
FROM corpus_classified WHERE status IN ('too_few_fields', 'bad_count')
UNION ALL
SELECT line_id, pos, CASE WHEN len(parts) < 4 THEN 'bad_token' ELSE 'bad_head' END AS reason, piece AS raw
FROM piece_parsed WHERE head IS NULL
