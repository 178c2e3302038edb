SELECT word1, word2, label,
       max(jaccard) FILTER (WHERE weight = 'freq') AS freq,
       max(jaccard) FILTER (WHERE weight = 'prob') AS prob,
       max(jaccard) FILTER (WHERE weight = 'pmi') AS pmi,
       max(jaccard) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
