SELECT word1, word2, label,
       max(manhattan) FILTER (WHERE weight = 'freq') AS freq,
       max(manhattan) FILTER (WHERE weight = 'prob') AS prob,
       max(manhattan) FILTER (WHERE weight = 'pmi') AS pmi,
       max(manhattan) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
