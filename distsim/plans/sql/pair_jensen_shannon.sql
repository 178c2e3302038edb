SELECT word1, word2, label,
       max(jensen_shannon) FILTER (WHERE weight = 'freq') AS freq,
       max(jensen_shannon) FILTER (WHERE weight = 'prob') AS prob,
       max(jensen_shannon) FILTER (WHERE weight = 'pmi') AS pmi,
       max(jensen_shannon) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
