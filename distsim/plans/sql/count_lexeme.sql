SELECT lexeme, count_l FROM lexeme_counts WHERE variant = 'pos'
