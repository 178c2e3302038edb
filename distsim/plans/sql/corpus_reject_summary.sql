SELECT shard, reason, count(*) AS n, count(DISTINCT line_id) AS lines FROM (
    SELECT shard, line_id, status AS reason FROM corpus_classified WHERE status IN ('too_few_fields', 'bad_count')
    UNION ALL
    SELECT shard, line_id, CASE WHEN len(parts) < 4 THEN 'bad_token' ELSE 'bad_head' END FROM piece_parsed WHERE head IS NULL
) GROUP BY shard, reason
