SELECT stem, count(*) AS n_words, list_sort(list(word)) AS words FROM stems GROUP BY stem HAVING count(*) > 1
