SELECT word_a, word_b, list_sort(list(DISTINCT label)) AS labels, count(*) AS n_lines FROM (
    SELECT least(s1.stem, s2.stem) AS word_a, greatest(s1.stem, s2.stem) AS word_b, lower(r.label) AS label
    FROM raw_pairs r
    JOIN stems s1 ON s1.word = lower(r.word1)
    JOIN stems s2 ON s2.word = lower(r.word2)
) GROUP BY word_a, word_b
HAVING count(DISTINCT label) > 1
