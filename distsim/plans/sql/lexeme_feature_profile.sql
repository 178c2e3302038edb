SELECT c.lexeme, c.feature, c.count_l, c.count_f, c.total_l, c.total_f, w.freq, w.prob, w.pmi, w.ttest
FROM counts c JOIN weights w USING (variant, lexeme, feature)
WHERE variant = 'pos'
  AND lexeme = (SELECT lexeme FROM counts WHERE variant = 'pos' ORDER BY count_l DESC, lexeme LIMIT 1)
