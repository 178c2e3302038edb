SELECT lexeme, feature, freq FROM vocabulary_weights WHERE variant = 'pos'
