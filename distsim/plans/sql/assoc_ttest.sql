SELECT lexeme, feature, ttest FROM vocabulary_weights WHERE variant = 'pos'
