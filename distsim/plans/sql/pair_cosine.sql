SELECT word1, word2, label,
       max(cosine) FILTER (WHERE weight = 'freq') AS freq,
       max(cosine) FILTER (WHERE weight = 'prob') AS prob,
       max(cosine) FILTER (WHERE weight = 'pmi') AS pmi,
       max(cosine) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
