SELECT word1, word2, label, freq, prob, pmi, ttest FROM compat_jaccard WHERE variant = 'pos_one_side'
