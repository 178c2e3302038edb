SELECT feature, count_f FROM feature_counts WHERE variant = 'pos'
