SELECT word1, word2, label,
       max(dice) FILTER (WHERE weight = 'freq') AS freq,
       max(dice) FILTER (WHERE weight = 'prob') AS prob,
       max(dice) FILTER (WHERE weight = 'pmi') AS pmi,
       max(dice) FILTER (WHERE weight = 'ttest') AS ttest
FROM pair_measures WHERE variant = 'pos'
GROUP BY word1, word2, label
