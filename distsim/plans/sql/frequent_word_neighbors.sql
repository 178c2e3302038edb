-- The 200 lexemes of largest count_l (ties by lexeme), each with its 10 most PMI-cosine-similar
-- others among them; a pair sharing no feature has cosine 0.
, frequent AS (
    SELECT lexeme FROM (SELECT lexeme, max(count_l) AS count_l FROM counts WHERE variant = 'pos' GROUP BY lexeme)
    ORDER BY count_l DESC, lexeme ASC LIMIT 200
),
frequent_vectors AS (
    SELECT w.lexeme, w.feature, w.pmi FROM weights w JOIN frequent f ON f.lexeme = w.lexeme WHERE w.variant = 'pos'
),
frequent_norms AS (
    SELECT lexeme, sqrt(sum(pmi * pmi)) AS norm FROM frequent_vectors GROUP BY lexeme
),
frequent_dots AS (
    SELECT a.lexeme AS x, b.lexeme AS y, sum(a.pmi * b.pmi) AS dot
    FROM frequent_vectors a JOIN frequent_vectors b ON a.feature = b.feature AND a.lexeme <> b.lexeme
    GROUP BY a.lexeme, b.lexeme
),
-- Over the union of both words' features an absent side is 0, and an infinite weight times 0
-- is NaN: such a pair's dot product is NaN.
unmatched_infinite AS (
    SELECT DISTINCT v.lexeme AS x, f.lexeme AS y
    FROM frequent_vectors v JOIN frequent f ON f.lexeme <> v.lexeme
    WHERE NOT isfinite(v.pmi)
      AND NOT EXISTS (SELECT 1 FROM frequent_vectors o WHERE o.lexeme = f.lexeme AND o.feature = v.feature)
)
SELECT lexeme, rank, neighbor, cosine FROM (
    SELECT x AS lexeme, y AS neighbor, cosine,
           CAST(row_number() OVER (PARTITION BY x ORDER BY cosine DESC, y ASC) AS INTEGER) AS rank
    FROM (
        SELECT fx.lexeme AS x, fy.lexeme AS y,
               CASE WHEN nx.norm * ny.norm = 0 THEN 0.0
                    WHEN u1.x IS NOT NULL OR u2.x IS NOT NULL THEN CAST('NaN' AS DOUBLE)
                    ELSE coalesce(d.dot, 0.0) / (nx.norm * ny.norm) END + 0.0 AS cosine
        FROM frequent fx JOIN frequent fy ON fx.lexeme <> fy.lexeme
        JOIN frequent_norms nx ON nx.lexeme = fx.lexeme
        JOIN frequent_norms ny ON ny.lexeme = fy.lexeme
        LEFT JOIN frequent_dots d ON d.x = fx.lexeme AND d.y = fy.lexeme
        LEFT JOIN unmatched_infinite u1 ON u1.x = fx.lexeme AND u1.y = fy.lexeme
        LEFT JOIN unmatched_infinite u2 ON u2.x = fy.lexeme AND u2.y = fx.lexeme
    )
) WHERE rank <= 10
