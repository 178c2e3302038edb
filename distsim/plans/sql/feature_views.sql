-- Shared definitions for the reference SQL of the classifier queries, over the table
-- feature_lines (line 0 is the header).  Appended after the corpus definitions.

-- Fields split on commas outside double quotes; surrounding quotes removed, doubled quotes undone.
feature_fields AS (
    SELECT row_no, line,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
    FROM feature_lines WHERE row_no <> 0
),
vectors AS (
    SELECT row_no, fields[1] AS word1, fields[2] AS word2,
           TRY_CAST(fields[3] AS DOUBLE) AS feature0,
           TRY_CAST(fields[4] AS DOUBLE) AS feature1,
           TRY_CAST(fields[5] AS DOUBLE) AS feature2,
           TRY_CAST(fields[6] AS DOUBLE) AS feature3,
           TRY_CAST(fields[7] AS DOUBLE) AS feature4,
           TRY_CAST(fields[8] AS DOUBLE) AS feature5,
           TRY_CAST(fields[9] AS DOUBLE) AS feature6,
           TRY_CAST(fields[10] AS DOUBLE) AS feature7,
           TRY_CAST(fields[11] AS DOUBLE) AS feature8,
           TRY_CAST(fields[12] AS DOUBLE) AS feature9,
           TRY_CAST(fields[13] AS DOUBLE) AS feature10,
           TRY_CAST(fields[14] AS DOUBLE) AS feature11,
           TRY_CAST(fields[15] AS DOUBLE) AS feature12,
           TRY_CAST(fields[16] AS DOUBLE) AS feature13,
           TRY_CAST(fields[17] AS DOUBLE) AS feature14,
           TRY_CAST(fields[18] AS DOUBLE) AS feature15,
           TRY_CAST(fields[19] AS DOUBLE) AS feature16,
           TRY_CAST(fields[20] AS DOUBLE) AS feature17,
           TRY_CAST(fields[21] AS DOUBLE) AS feature18,
           TRY_CAST(fields[22] AS DOUBLE) AS feature19,
           TRY_CAST(fields[23] AS DOUBLE) AS feature20,
           TRY_CAST(fields[24] AS DOUBLE) AS feature21,
           TRY_CAST(fields[25] AS DOUBLE) AS feature22,
           TRY_CAST(fields[26] AS DOUBLE) AS feature23,
           lower(replace(fields[27], chr(304), 'i' || chr(775))) AS label
    FROM feature_fields WHERE len(fields) = 27
),

-- Gaussian naive Bayes over all rows: finite cells only, add-one class priors, and a standard
-- deviation floored at a sixth of the column's value step.
feature_cells AS (
    SELECT row_no, label, attr, x
    FROM (UNPIVOT (SELECT row_no, label, feature0, feature1, feature2, feature3, feature4, feature5, feature6, feature7, feature8, feature9, feature10, feature11, feature12, feature13, feature14, feature15, feature16, feature17, feature18, feature19, feature20, feature21, feature22, feature23 FROM vectors) ON feature0, feature1, feature2, feature3, feature4, feature5, feature6, feature7, feature8, feature9, feature10, feature11, feature12, feature13, feature14, feature15, feature16, feature17, feature18, feature19, feature20, feature21, feature22, feature23 INTO NAME attr VALUE x)
    WHERE x IS NOT NULL AND isfinite(x)
),
nb_classes AS (
    SELECT label, count(*) AS n_k,
           ln((count(*) + 1) / ((SELECT count(*) FROM vectors) + (SELECT count(DISTINCT label) FROM vectors))) AS log_prior
    FROM vectors GROUP BY label
),
nb_steps AS (
    SELECT attr, CASE WHEN count(DISTINCT x) > 1 THEN (max(x) - min(x)) / (count(DISTINCT x) - 1) ELSE 0.01 END AS step
    FROM feature_cells GROUP BY attr
    HAVING count(DISTINCT label) = (SELECT count(*) FROM nb_classes)
),
nb_numeric AS (
    SELECT c.label, c.attr, count(*) AS n, avg(c.x) AS mean, greatest(stddev_pop(c.x), s.step / 6) AS sd, k.log_prior
    FROM feature_cells c JOIN nb_steps s ON s.attr = c.attr JOIN nb_classes k ON k.label = c.label
    GROUP BY c.label, c.attr, s.step, k.log_prior
),
nb_scores AS (
    SELECT v.row_no, k.label,
           k.log_prior + coalesce((SELECT sum(-ln(m.sd) - (c.x - m.mean) * (c.x - m.mean) / (2 * m.sd * m.sd))
                                   FROM feature_cells c JOIN nb_numeric m ON m.attr = c.attr AND m.label = k.label
                                   WHERE c.row_no = v.row_no), 0.0) AS score
    FROM vectors v, nb_classes k
),
nb_predictions AS (
    SELECT row_no, label AS predicted FROM (
        SELECT row_no, label, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, label ASC) AS r FROM nb_scores
    ) WHERE r = 1
),
nb_word_values AS (
    SELECT label, 'word1' AS attr, word1 AS value FROM vectors WHERE word1 IS NOT NULL
    UNION ALL SELECT label, 'word2', word2 FROM vectors WHERE word2 IS NOT NULL
),
nb_nominal AS (
    SELECT k.label, g.attr, g.value, coalesce(s.n, 0) AS n,
           ln((coalesce(s.n, 0) + 1) / (k.n_k + d.n_values)) AS log_prob
    FROM (SELECT DISTINCT attr, value FROM nb_word_values) g
    CROSS JOIN nb_classes k
    JOIN (SELECT attr, count(DISTINCT value) AS n_values FROM nb_word_values GROUP BY attr) d ON d.attr = g.attr
    LEFT JOIN (SELECT label, attr, value, count(*) AS n FROM nb_word_values GROUP BY ALL) s
           ON s.label = k.label AND s.attr = g.attr AND s.value = g.value
)
