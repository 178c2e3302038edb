SELECT word1, word2, label,
       max(euclidean) FILTER (WHERE weight = 'freq') AS freq,
       max(euclidean) FILTER (WHERE weight = 'prob') AS prob,
       max(euclidean) FILTER (WHERE weight = 'pmi') AS pmi,
       max(euclidean) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
