SELECT word1, word2, label, side, feature, freq, prob, pmi, ttest FROM pair_feature_rows WHERE variant = 'pos'
