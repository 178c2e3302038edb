SELECT word1, word2, label FROM pairs
