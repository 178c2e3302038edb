SELECT lexeme, feature, freq, prob, pmi, ttest FROM vocabulary_weights WHERE variant = 'dep'
