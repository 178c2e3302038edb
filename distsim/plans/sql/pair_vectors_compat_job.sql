SELECT v.word1, v.word2, v.label,
       feature0, feature1, feature2, j.freq AS feature3, feature4, feature5,
       feature6, feature7, feature8, j.prob AS feature9, feature10, feature11,
       feature12, feature13, feature14, j.pmi AS feature15, feature16, feature17,
       feature18, feature19, feature20, j.ttest AS feature21, feature22, feature23
FROM pair_vectors v JOIN compat_jaccard j ON j.word1 = v.word1 AND j.word2 = v.word2 AND j.label = v.label AND j.variant = v.variant
WHERE v.variant = 'compat'
