SELECT lexeme, feature, pmi FROM vocabulary_weights WHERE variant = 'pos'
