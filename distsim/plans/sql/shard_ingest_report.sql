SELECT l.shard,
       count(*) AS lines,
       count(*) FILTER (WHERE l.status = 'blank') AS blank,
       count(*) FILTER (WHERE l.status = 'kept') AS kept,
       count(*) FILTER (WHERE l.status IN ('too_few_fields', 'bad_count')) AS rejected_lines,
       CAST(coalesce(sum(p.bad_tokens), 0) AS BIGINT) AS bad_tokens,
       CAST(coalesce(sum(p.tokens), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(a.arcs), 0) AS BIGINT) AS arcs,
       coalesce(sum(p.share_l), 0.0) AS total_l,
       coalesce(sum(a.share_f), 0.0) AS total_f,
       min(l.arrived_at) AS first_arrival,
       max(l.arrived_at) AS last_arrival
FROM corpus_classified l
LEFT JOIN (SELECT line_id, count(*) FILTER (WHERE head IS NULL) AS bad_tokens,
                  count(*) FILTER (WHERE head IS NOT NULL) AS tokens,
                  sum(count) FILTER (WHERE head IS NOT NULL) AS share_l
           FROM piece_parsed GROUP BY line_id) p ON p.line_id = l.line_id
LEFT JOIN (SELECT line_id, count(*) AS arcs, sum(count) AS share_f
           FROM surface_arcs WHERE variant = 'pos' GROUP BY line_id) a ON a.line_id = l.line_id
GROUP BY l.shard
