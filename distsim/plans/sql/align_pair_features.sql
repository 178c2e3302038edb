SELECT word1, word2, label, feature, a_freq, a_prob, a_pmi, a_ttest, b_freq, b_prob, b_pmi, b_ttest
FROM aligned WHERE variant = 'pos'
