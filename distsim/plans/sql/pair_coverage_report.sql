SELECT p.word1, p.word2, p.label,
       coalesce(n1.n, 0) AS n_features1, coalesce(n2.n, 0) AS n_features2,
       (SELECT count(*) FROM vocabulary_counts c1 JOIN vocabulary_counts c2
            ON c2.variant = 'pos' AND c2.lexeme = p.word2 AND c2.feature = c1.feature
        WHERE c1.variant = 'pos' AND c1.lexeme = p.word1) AS shared,
       coalesce(n1.count_l, 0.0) AS count_l1, coalesce(n2.count_l, 0.0) AS count_l2,
       p.word1 = p.word2 AS same_stem
FROM pairs p
LEFT JOIN (SELECT lexeme, count(*) AS n, max(count_l) AS count_l FROM vocabulary_counts WHERE variant = 'pos' GROUP BY lexeme) n1
       ON n1.lexeme = p.word1
LEFT JOIN (SELECT lexeme, count(*) AS n, max(count_l) AS count_l FROM vocabulary_counts WHERE variant = 'pos' GROUP BY lexeme) n2
       ON n2.lexeme = p.word2
