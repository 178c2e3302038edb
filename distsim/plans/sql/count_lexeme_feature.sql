SELECT lexeme, feature, count_lf FROM cells WHERE variant = 'pos'
