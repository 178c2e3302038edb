SELECT lexeme, feature, count_lf, count_l, count_f, total_l, total_f FROM vocabulary_counts WHERE variant = 'pos'
