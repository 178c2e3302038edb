SELECT lexeme, feature, prob FROM vocabulary_weights WHERE variant = 'pos'
