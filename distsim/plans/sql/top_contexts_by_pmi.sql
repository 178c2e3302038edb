-- PMI is ranked through count_lf / count_f (count_l / total_l where e is 0), which orders one
-- lexeme's cells exactly as PMI does, so mathematically equal PMI values tie exactly.
SELECT lexeme, rank, feature, pmi, freq FROM (
    SELECT w.lexeme, w.feature, w.pmi, w.freq,
           CAST(row_number() OVER (
               PARTITION BY w.lexeme
               ORDER BY CASE WHEN c.count_l = 0 THEN 0.0
                             WHEN c.count_f = 0 THEN c.count_l / c.total_l
                             ELSE c.count_lf / c.count_f END DESC,
                        w.freq DESC, w.feature ASC) AS INTEGER) AS rank
    FROM vocabulary_weights w
    JOIN vocabulary_counts c ON c.variant = w.variant AND c.lexeme = w.lexeme AND c.feature = w.feature
    WHERE w.variant = 'pos'
) WHERE rank <= 10
