SELECT lexeme, feature, freq, prob, pmi, ttest FROM weights WHERE variant = 'pos'
