, lengths AS (
    SELECT lexeme, sqrt(sum(pmi * pmi)) AS length FROM weights WHERE variant = 'pos' GROUP BY lexeme
)
SELECT p.word1, p.word2, p.label, a.feature, a.pmi AS pmi1, b.pmi AS pmi2,
       CASE WHEN la.length * lb.length = 0 THEN 0.0 ELSE a.pmi * b.pmi / (la.length * lb.length) END AS contribution
FROM pairs p
JOIN weights a ON a.variant = 'pos' AND a.lexeme = p.word1
JOIN weights b ON b.variant = 'pos' AND b.lexeme = p.word2 AND b.feature = a.feature
JOIN lengths la ON la.lexeme = p.word1
JOIN lengths lb ON lb.lexeme = p.word2
