SELECT pair_line, word1, word2, label FROM raw_pairs
