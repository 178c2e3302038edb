, numbers AS (
    SELECT weight, measure, 'feature' || (6 * w + m) AS name
    FROM (SELECT unnest(['freq', 'prob', 'pmi', 'ttest']) AS weight, unnest(range(4)) AS w),
         (SELECT unnest(['manhattan', 'euclidean', 'cosine', 'jaccard', 'dice', 'jensen_shannon']) AS measure, unnest(range(6)) AS m)
),
labeled AS (
    SELECT name, label, x FROM (UNPIVOT (SELECT * EXCLUDE (row_no, word1, word2) FROM vectors) ON COLUMNS('feature.*') INTO NAME name VALUE x)
    WHERE x IS NOT NULL AND NOT isnan(x) AND label IN ('true', 'false')
),
wins AS (
    SELECT t.name, avg(CASE WHEN t.x > f.x THEN 1.0 WHEN t.x = f.x THEN 0.5 ELSE 0.0 END) AS auc
    FROM labeled t JOIN labeled f ON f.name = t.name AND t.label = 'true' AND f.label = 'false' GROUP BY t.name
)
SELECT n.weight, n.measure,
       (SELECT count(*) FROM labeled l WHERE l.name = n.name AND l.label = 'true') AS n_true,
       (SELECT count(*) FROM labeled l WHERE l.name = n.name AND l.label = 'false') AS n_false,
       w.auc
FROM numbers n LEFT JOIN wins w ON w.name = n.name
