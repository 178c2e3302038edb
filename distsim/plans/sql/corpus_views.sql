-- Shared definitions for the reference SQL of the corpus, counting, weighting and pair queries.
-- Written for DuckDB over the tables ngram_lines and pair_lines; each query file is appended to
-- this list of common table expressions.  The SQL states what the Spark jobs compute, row by row,
-- without their partitioning or staging: it is a test of results, not a plan.
--
-- Variants of the counting pipeline are rows of one table, told apart by `variant`:
--   'pos'    tokens numbered before malformed pieces are dropped, features labeled by the tag
--   'dep'    the same tokens, features labeled by the dependency relation
--   'compat' tokens numbered after malformed pieces are dropped, features labeled by the tag
--   'pos_one_side' (pair tables only) the 'pos' weights, with a pair of equal stems filling side 1 only
-- Word lower-casing maps capital dotted I to i with a combining dot above, as full Unicode
-- case mapping does.

-- Corpus lines: strip trailing tabs, split on tabs, classify, parse the count field.
corpus_fields AS (
    SELECT line_id, shard, arrived_at, line,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM ngram_lines
),
corpus_numbers AS (
    SELECT *,
           CASE WHEN len(f) >= 3
                 AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS number
    FROM corpus_fields
),
corpus_classified AS (
    SELECT line_id, shard, arrived_at, line,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN number IS NULL OR NOT isfinite(number) OR number < 0 THEN 'bad_count'
                ELSE 'kept' END AS status,
           f[2] AS ngram,
           CASE WHEN number = 0 THEN 0.0 ELSE number END AS count
    FROM corpus_numbers
),
corpus_lines AS (
    SELECT line_id, ngram, count FROM corpus_classified WHERE status = 'kept'
),

-- White-space pieces of kept lines, numbered from 1, and their slash-separated parts.
corpus_pieces AS (
    SELECT line_id, shard, count,
           list_filter(regexp_split_to_array(ngram, '\s+'), lambda p: p <> '') AS pieces
    FROM corpus_classified WHERE status = 'kept'
),
piece_rows AS (
    SELECT line_id, shard, count, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos
    FROM corpus_pieces
),
piece_parts AS (
    SELECT line_id, shard, count, CAST(pos AS INTEGER) AS pos, piece, string_split(rtrim(piece, '/'), '/') AS parts
    FROM piece_rows
),
piece_parsed AS (
    SELECT *,
           CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[4], '[+-]?[0-9]+')
                THEN TRY_CAST(parts[4] AS INTEGER) END AS head
    FROM piece_parts
),
tokens AS (
    SELECT line_id, pos, lower(replace(parts[1], chr(304), 'i' || chr(775))) AS word, lower(replace(parts[2], chr(304), 'i' || chr(775))) AS tag, parts[3] AS dep, head, count
    FROM piece_parsed WHERE head IS NOT NULL
),
tokens_compat AS (
    SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY pos) AS INTEGER) AS pos,
           word, tag, dep, head, count
    FROM tokens
),

-- Head-to-dependent arcs on surface words: dependent d, head h with h.pos = d.head.
surface_arcs AS (
    SELECT v.variant, d.line_id, h.pos AS head_pos, d.pos AS dep_pos, h.word AS head_word,
           d.word AS dep_word, CASE WHEN v.variant = 'dep' THEN d.dep ELSE d.tag END AS label, d.count,
           d.pos = min(d.pos) OVER (PARTITION BY v.variant, d.line_id, d.head) AS first_arc
    FROM (SELECT 'pos' AS variant UNION ALL SELECT 'dep') v, tokens d
    JOIN tokens h ON h.line_id = d.line_id AND h.pos = d.head
    UNION ALL
    SELECT 'compat', d.line_id, h.pos, d.pos, h.word, d.word, d.tag, d.count,
           d.pos = min(d.pos) OVER (PARTITION BY d.line_id, d.head)
    FROM tokens_compat d JOIN tokens_compat h ON h.line_id = d.line_id AND h.pos = d.head
),

-- Labeled pairs: exactly three tab-separated fields, kept as written.
raw_pairs AS (
    SELECT pair_line, f[1] AS word1, f[2] AS word2, f[3] AS label
    FROM (SELECT pair_line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM pair_lines)
    WHERE len(f) = 3
),

-- Porter (1980) stemmer, Snowball 'porter' variant, one step per table expression.
-- p1 and p2 are the lengths before the regions R1 and R2; a suffix lies in R1 when
-- p1 <= length(w) - length(suffix).  Y marks a consonant y.
stem_input AS (
    SELECT DISTINCT word FROM (
        SELECT word FROM tokens
        UNION ALL SELECT lower(replace(word1, chr(304), 'i' || chr(775))) FROM raw_pairs
        UNION ALL SELECT lower(replace(word2, chr(304), 'i' || chr(775))) FROM raw_pairs
    ) WHERE word IS NOT NULL
),
porter_marked AS (
    SELECT word, regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w
    FROM stem_input
),
porter_r1 AS (
    SELECT word, w,
           CASE WHEN regexp_extract(w, '^[^aeiouy]*[aeiouy]+[^aeiouy]', 0) = '' THEN length(w)
                ELSE length(regexp_extract(w, '^[^aeiouy]*[aeiouy]+[^aeiouy]', 0)) END AS p1
    FROM porter_marked
),
porter_r2 AS (
    SELECT word, w, p1,
           CASE WHEN regexp_extract(substring(w, p1 + 1), '^[^aeiouy]*[aeiouy]+[^aeiouy]', 0) = '' THEN length(w)
                ELSE p1 + length(regexp_extract(substring(w, p1 + 1), '^[^aeiouy]*[aeiouy]+[^aeiouy]', 0)) END AS p2
    FROM porter_r1
),
porter_1a AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'sses') THEN substring(w, 1, length(w) - 2)
                WHEN ends_with(w, 'ies') THEN substring(w, 1, length(w) - 3) || 'i'
                WHEN ends_with(w, 'ss') THEN w
                WHEN ends_with(w, 's') THEN substring(w, 1, length(w) - 1)
                ELSE w END AS w
    FROM porter_r2
),
porter_1b AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'eed') THEN CASE WHEN p1 <= length(w) - 3 THEN substring(w, 1, length(w) - 1) ELSE w END
                WHEN ends_with(w, 'ed') AND regexp_matches(substring(w, 1, length(w) - 2), '[aeiouy]')
                    THEN substring(w, 1, length(w) - 2)
                WHEN ends_with(w, 'ing') AND regexp_matches(substring(w, 1, length(w) - 3), '[aeiouy]')
                    THEN substring(w, 1, length(w) - 3)
                ELSE w END AS w,
           (NOT ends_with(w, 'eed') AND ends_with(w, 'ed') AND regexp_matches(substring(w, 1, length(w) - 2), '[aeiouy]'))
           OR (ends_with(w, 'ing') AND regexp_matches(substring(w, 1, length(w) - 3), '[aeiouy]')) AS hit
    FROM porter_1a
),
porter_1b_tidy AS (
    SELECT word, p1, p2,
           CASE WHEN NOT hit THEN w
                WHEN ends_with(w, 'at') OR ends_with(w, 'bl') OR ends_with(w, 'iz') THEN w || 'e'
                WHEN regexp_matches(w, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN substring(w, 1, length(w) - 1)
                WHEN length(w) = p1 AND regexp_matches(w, '[^aeiouy][aeiouy][^aeiouywxY]$') THEN w || 'e'
                ELSE w END AS w
    FROM porter_1b
),
porter_1c AS (
    SELECT word, p1, p2,
           CASE WHEN (ends_with(w, 'y') OR ends_with(w, 'Y'))
                 AND regexp_matches(substring(w, 1, length(w) - 1), '[aeiouy]')
                THEN substring(w, 1, length(w) - 1) || 'i' ELSE w END AS w
    FROM porter_1b_tidy
),
-- Step 2 rules, suffix -> replacement, longest suffix first.
porter_2 AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'ational') THEN CASE WHEN p1 <= length(w) - 7 THEN substring(w, 1, length(w) - 7) || 'ate' ELSE w END
                WHEN ends_with(w, 'ization') THEN CASE WHEN p1 <= length(w) - 7 THEN substring(w, 1, length(w) - 7) || 'ize' ELSE w END
                WHEN ends_with(w, 'iveness') THEN CASE WHEN p1 <= length(w) - 7 THEN substring(w, 1, length(w) - 7) || 'ive' ELSE w END
                WHEN ends_with(w, 'fulness') THEN CASE WHEN p1 <= length(w) - 7 THEN substring(w, 1, length(w) - 7) || 'ful' ELSE w END
                WHEN ends_with(w, 'ousness') THEN CASE WHEN p1 <= length(w) - 7 THEN substring(w, 1, length(w) - 7) || 'ous' ELSE w END
                WHEN ends_with(w, 'tional') THEN CASE WHEN p1 <= length(w) - 6 THEN substring(w, 1, length(w) - 6) || 'tion' ELSE w END
                WHEN ends_with(w, 'biliti') THEN CASE WHEN p1 <= length(w) - 6 THEN substring(w, 1, length(w) - 6) || 'ble' ELSE w END
                WHEN ends_with(w, 'entli') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ent' ELSE w END
                WHEN ends_with(w, 'ousli') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ous' ELSE w END
                WHEN ends_with(w, 'ation') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ate' ELSE w END
                WHEN ends_with(w, 'alism') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'al' ELSE w END
                WHEN ends_with(w, 'aliti') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'al' ELSE w END
                WHEN ends_with(w, 'iviti') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ive' ELSE w END
                WHEN ends_with(w, 'enci') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'ence' ELSE w END
                WHEN ends_with(w, 'anci') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'ance' ELSE w END
                WHEN ends_with(w, 'izer') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'ize' ELSE w END
                WHEN ends_with(w, 'abli') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'able' ELSE w END
                WHEN ends_with(w, 'alli') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'al' ELSE w END
                WHEN ends_with(w, 'ator') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'ate' ELSE w END
                WHEN ends_with(w, 'eli') THEN CASE WHEN p1 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) || 'e' ELSE w END
                ELSE w END AS w
    FROM porter_1c
),
-- Step 3 rules, suffix -> replacement, longest suffix first.
porter_3 AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'icate') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ic' ELSE w END
                WHEN ends_with(w, 'ative') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) ELSE w END
                WHEN ends_with(w, 'alize') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'al' ELSE w END
                WHEN ends_with(w, 'iciti') THEN CASE WHEN p1 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) || 'ic' ELSE w END
                WHEN ends_with(w, 'ical') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) || 'ic' ELSE w END
                WHEN ends_with(w, 'ness') THEN CASE WHEN p1 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'ful') THEN CASE WHEN p1 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                ELSE w END AS w
    FROM porter_2
),
-- Step 4 suffixes, removed inside R2, longest suffix first; 'ion' only after s or t.
porter_4 AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'ement') THEN CASE WHEN p2 <= length(w) - 5 THEN substring(w, 1, length(w) - 5) ELSE w END
                WHEN ends_with(w, 'ance') THEN CASE WHEN p2 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'ence') THEN CASE WHEN p2 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'able') THEN CASE WHEN p2 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'ible') THEN CASE WHEN p2 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'ment') THEN CASE WHEN p2 <= length(w) - 4 THEN substring(w, 1, length(w) - 4) ELSE w END
                WHEN ends_with(w, 'ant') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ent') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ion') THEN
                    CASE WHEN p2 <= length(w) - 3 AND regexp_matches(substring(w, 1, length(w) - 3), '[st]$')
                         THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ism') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ate') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'iti') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ous') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ive') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'ize') THEN CASE WHEN p2 <= length(w) - 3 THEN substring(w, 1, length(w) - 3) ELSE w END
                WHEN ends_with(w, 'al') THEN CASE WHEN p2 <= length(w) - 2 THEN substring(w, 1, length(w) - 2) ELSE w END
                WHEN ends_with(w, 'er') THEN CASE WHEN p2 <= length(w) - 2 THEN substring(w, 1, length(w) - 2) ELSE w END
                WHEN ends_with(w, 'ic') THEN CASE WHEN p2 <= length(w) - 2 THEN substring(w, 1, length(w) - 2) ELSE w END
                WHEN ends_with(w, 'ou') THEN CASE WHEN p2 <= length(w) - 2 THEN substring(w, 1, length(w) - 2) ELSE w END
                ELSE w END AS w
    FROM porter_3
),
porter_5a AS (
    SELECT word, p1, p2,
           CASE WHEN ends_with(w, 'e')
                 AND (p2 <= length(w) - 1
                      OR (p1 <= length(w) - 1
                          AND NOT regexp_matches(substring(w, 1, length(w) - 1), '[^aeiouy][aeiouy][^aeiouywxY]$')))
                THEN substring(w, 1, length(w) - 1) ELSE w END AS w
    FROM porter_4
),
porter_5b AS (
    SELECT word,
           CASE WHEN ends_with(w, 'll') AND p2 <= length(w) - 1 THEN substring(w, 1, length(w) - 1) ELSE w END AS w
    FROM porter_5a
),
stems AS (
    SELECT word, replace(w, 'Y', 'y') AS stem FROM porter_5b
),

-- Stemmed arcs, then the contingency counts of every observed (lexeme, feature) cell.
arcs AS (
    SELECT a.variant, a.line_id, a.head_pos, a.dep_pos, sh.stem AS lexeme, sd.stem || '-' || a.label AS feature,
           a.count, a.first_arc
    FROM surface_arcs a
    JOIN stems sh ON sh.word = a.head_word
    JOIN stems sd ON sd.word = a.dep_word
),
cells AS (
    SELECT variant, lexeme, feature, sum(count) AS count_lf FROM arcs GROUP BY variant, lexeme, feature
),
lexeme_counts AS (
    SELECT variant, lexeme, sum(count) AS count_l FROM arcs WHERE first_arc GROUP BY variant, lexeme
),
feature_counts AS (
    SELECT variant, feature, sum(count) AS count_f FROM arcs GROUP BY variant, feature
),
totals AS (
    SELECT v.variant,
           coalesce((SELECT sum(count) FROM tokens), 0.0) AS total_l,
           coalesce((SELECT sum(a.count) FROM arcs a WHERE a.variant = v.variant), 0.0) AS total_f
    FROM (SELECT 'pos' AS variant UNION ALL SELECT 'dep' UNION ALL SELECT 'compat') v
),
counts AS (
    SELECT c.variant, c.lexeme, c.feature, c.count_lf, coalesce(l.count_l, 0.0) AS count_l,
           coalesce(f.count_f, 0.0) AS count_f, t.total_l, t.total_f
    FROM cells c
    LEFT JOIN lexeme_counts l ON l.variant = c.variant AND l.lexeme = c.lexeme
    LEFT JOIN feature_counts f ON f.variant = c.variant AND f.feature = c.feature
    JOIN totals t ON t.variant = c.variant
),

-- Normalized pairs and the pair vocabulary.
pairs AS (
    SELECT DISTINCT s1.stem AS word1, s2.stem AS word2, lower(replace(r.label, chr(304), 'i' || chr(775))) AS label
    FROM raw_pairs r
    JOIN stems s1 ON s1.word = lower(replace(r.word1, chr(304), 'i' || chr(775)))
    JOIN stems s2 ON s2.word = lower(replace(r.word2, chr(304), 'i' || chr(775)))
),
pair_vocabulary AS (
    SELECT word1 AS lexeme FROM pairs UNION SELECT word2 FROM pairs
),
vocabulary_counts AS (
    SELECT * FROM counts WHERE lexeme IN (SELECT lexeme FROM pair_vocabulary)
),

-- Four association weights of every counted cell.
weight_inputs AS (
    SELECT *, count_lf / total_f AS p,
           CASE WHEN count_f = 0 THEN 0.0 ELSE (count_l / total_l) * (count_f / total_f) END AS e
    FROM counts
),
weights AS (
    SELECT variant, lexeme, feature,
           count_lf AS freq,
           CASE WHEN count_l = 0 THEN 0.0 ELSE count_lf / count_l END AS prob,
           CASE WHEN e = 0 THEN 0.0
                WHEN p / e > 0 THEN ln(p / e)
                WHEN p / e = 0 THEN CAST('-Infinity' AS DOUBLE)
                ELSE CAST('NaN' AS DOUBLE) END AS pmi,
           CASE WHEN e = 0 THEN 0.0 ELSE (p - e) / sqrt(e) END AS ttest
    FROM weight_inputs
),
vocabulary_weights AS (
    SELECT * FROM weights WHERE lexeme IN (SELECT lexeme FROM pair_vocabulary)
),

-- Pair features: side 1 is word1's weight rows, side 2 word2's.  In the compat variant a pair of
-- two equal stems fills side 1 only; 'pos_one_side' does the same over the 'pos' weights.
sided_pairs AS (
    SELECT v.variant, CASE WHEN v.variant = 'pos_one_side' THEN 'pos' ELSE v.variant END AS weight_variant,
           p.word1, p.word2, p.label, s.side, CASE WHEN s.side = 1 THEN p.word1 ELSE p.word2 END AS lexeme
    FROM pairs p,
         (SELECT 1 AS side UNION ALL SELECT 2) s,
         (SELECT 'pos' AS variant UNION ALL SELECT 'dep' UNION ALL SELECT 'compat' UNION ALL SELECT 'pos_one_side') v
    WHERE NOT (v.variant IN ('compat', 'pos_one_side') AND s.side = 2 AND p.word1 = p.word2)
),
pair_feature_rows AS (
    SELECT s.variant, s.word1, s.word2, s.label, s.side, w.feature, w.freq, w.prob, w.pmi, w.ttest
    FROM sided_pairs s JOIN weights w ON w.variant = s.weight_variant AND w.lexeme = s.lexeme
),
aligned AS (
    SELECT variant, word1, word2, label, feature,
           coalesce(sum(freq) FILTER (WHERE side = 1), 0.0) AS a_freq,
           coalesce(sum(prob) FILTER (WHERE side = 1), 0.0) AS a_prob,
           coalesce(sum(pmi) FILTER (WHERE side = 1), 0.0) AS a_pmi,
           coalesce(sum(ttest) FILTER (WHERE side = 1), 0.0) AS a_ttest,
           coalesce(sum(freq) FILTER (WHERE side = 2), 0.0) AS b_freq,
           coalesce(sum(prob) FILTER (WHERE side = 2), 0.0) AS b_prob,
           coalesce(sum(pmi) FILTER (WHERE side = 2), 0.0) AS b_pmi,
           coalesce(sum(ttest) FILTER (WHERE side = 2), 0.0) AS b_ttest
    FROM pair_feature_rows
    GROUP BY variant, word1, word2, label, feature
),
-- One row per (pair, feature, weight) with the two sides a and b, so each measure is written once.
aligned_weights AS (
    SELECT variant, word1, word2, label, feature, 'freq' AS weight, a_freq AS a, b_freq AS b FROM aligned
    UNION ALL SELECT variant, word1, word2, label, feature, 'prob', a_prob, b_prob FROM aligned
    UNION ALL SELECT variant, word1, word2, label, feature, 'pmi', a_pmi, b_pmi FROM aligned
    UNION ALL SELECT variant, word1, word2, label, feature, 'ttest', a_ttest, b_ttest FROM aligned
),
measure_terms AS (
    SELECT *, (a + b) / 2 AS m FROM aligned_weights
),
weight_sums AS (
    SELECT variant, word1, word2, label, weight,
           sum(abs(a - b)) AS man,
           sum((a - b) * (a - b)) AS sq,
           sum(a * b) AS dot,
           sum(a * a) AS na,
           sum(b * b) AS nb,
           sum(least(a, b)) AS mn,
           sum(greatest(a, b)) AS mx,
           sum(CASE WHEN a <> 0 AND b <> 0 THEN least(a, b) ELSE 0.0 END) AS dnum,
           sum(a + b) AS dden,
           sum(CASE WHEN a = 0 OR m = 0 THEN 0.0
                    WHEN a / m < 0 THEN CAST('NaN' AS DOUBLE)
                    ELSE a * CASE WHEN a / m > 0 THEN ln(a / m) WHEN a / m = 0 THEN CAST('-Infinity' AS DOUBLE)
                                  ELSE CAST('NaN' AS DOUBLE) END END
             + CASE WHEN b = 0 OR m = 0 THEN 0.0
                    WHEN b / m < 0 THEN CAST('NaN' AS DOUBLE)
                    ELSE b * CASE WHEN b / m > 0 THEN ln(b / m) WHEN b / m = 0 THEN CAST('-Infinity' AS DOUBLE)
                                  ELSE CAST('NaN' AS DOUBLE) END END) AS js
    FROM measure_terms
    GROUP BY variant, word1, word2, label, weight
),
-- Every pair gets every weight; a pair without features sums to 0 throughout.
pair_weight_sums AS (
    SELECT v.variant, p.word1, p.word2, p.label, w.weight,
           coalesce(s.man, 0.0) AS man, coalesce(s.sq, 0.0) AS sq, coalesce(s.dot, 0.0) AS dot,
           coalesce(s.na, 0.0) AS na, coalesce(s.nb, 0.0) AS nb, coalesce(s.mn, 0.0) AS mn,
           coalesce(s.mx, 0.0) AS mx, coalesce(s.dnum, 0.0) AS dnum, coalesce(s.dden, 0.0) AS dden,
           coalesce(s.js, 0.0) AS js
    FROM pairs p
    CROSS JOIN (SELECT 'pos' AS variant UNION ALL SELECT 'dep' UNION ALL SELECT 'compat' UNION ALL SELECT 'pos_one_side') v
    CROSS JOIN (SELECT 'freq' AS weight UNION ALL SELECT 'prob' UNION ALL SELECT 'pmi' UNION ALL SELECT 'ttest') w
    LEFT JOIN weight_sums s
      ON s.variant = v.variant AND s.word1 = p.word1 AND s.word2 = p.word2 AND s.label = p.label AND s.weight = w.weight
),
pair_measures AS (
    SELECT variant, word1, word2, label, weight,
           man AS manhattan,
           sqrt(sq) AS euclidean,
           CASE WHEN sqrt(na) * sqrt(nb) = 0 THEN 0.0 ELSE dot / (sqrt(na) * sqrt(nb)) END AS cosine,
           CASE WHEN mx = 0 THEN 0.0 ELSE mn / mx END AS jaccard,
           CASE WHEN dden = 0 THEN 0.0 ELSE 2 * dnum / dden END AS dice,
           js AS jensen_shannon
    FROM pair_weight_sums
),
-- The legacy job's four Jaccard columns: the frequency column is a Jaccard score, the other three
-- read other accumulators, all over a denominator offset by 1e-100.
compat_jaccard AS (
    SELECT f.variant, f.word1, f.word2, f.label,
           f.mn / (1e-100 + f.mx) AS freq,
           r.sq / (1e-100 + r.mx) AS prob,
           r.dnum / (1e-100 + m.mx) AS pmi,
           (1e-100 + m.na) / (1e-100 + t.mx) AS ttest
    FROM pair_weight_sums f
    JOIN pair_weight_sums r ON r.variant = f.variant AND r.word1 = f.word1 AND r.word2 = f.word2 AND r.label = f.label AND r.weight = 'prob'
    JOIN pair_weight_sums m ON m.variant = f.variant AND m.word1 = f.word1 AND m.word2 = f.word2 AND m.label = f.label AND m.weight = 'pmi'
    JOIN pair_weight_sums t ON t.variant = f.variant AND t.word1 = f.word1 AND t.word2 = f.word2 AND t.label = f.label AND t.weight = 'ttest'
    WHERE f.weight = 'freq'
),
-- 24 numbers per pair: column 6 * weight + measure.
pair_vectors AS (
    SELECT variant, word1, word2, label,
           max(manhattan) FILTER (WHERE weight = 'freq') AS feature0,
           max(euclidean) FILTER (WHERE weight = 'freq') AS feature1,
           max(cosine) FILTER (WHERE weight = 'freq') AS feature2,
           max(jaccard) FILTER (WHERE weight = 'freq') AS feature3,
           max(dice) FILTER (WHERE weight = 'freq') AS feature4,
           max(jensen_shannon) FILTER (WHERE weight = 'freq') AS feature5,
           max(manhattan) FILTER (WHERE weight = 'prob') AS feature6,
           max(euclidean) FILTER (WHERE weight = 'prob') AS feature7,
           max(cosine) FILTER (WHERE weight = 'prob') AS feature8,
           max(jaccard) FILTER (WHERE weight = 'prob') AS feature9,
           max(dice) FILTER (WHERE weight = 'prob') AS feature10,
           max(jensen_shannon) FILTER (WHERE weight = 'prob') AS feature11,
           max(manhattan) FILTER (WHERE weight = 'pmi') AS feature12,
           max(euclidean) FILTER (WHERE weight = 'pmi') AS feature13,
           max(cosine) FILTER (WHERE weight = 'pmi') AS feature14,
           max(jaccard) FILTER (WHERE weight = 'pmi') AS feature15,
           max(dice) FILTER (WHERE weight = 'pmi') AS feature16,
           max(jensen_shannon) FILTER (WHERE weight = 'pmi') AS feature17,
           max(manhattan) FILTER (WHERE weight = 'ttest') AS feature18,
           max(euclidean) FILTER (WHERE weight = 'ttest') AS feature19,
           max(cosine) FILTER (WHERE weight = 'ttest') AS feature20,
           max(jaccard) FILTER (WHERE weight = 'ttest') AS feature21,
           max(dice) FILTER (WHERE weight = 'ttest') AS feature22,
           max(jensen_shannon) FILTER (WHERE weight = 'ttest') AS feature23
    FROM pair_measures
    GROUP BY variant, word1, word2, label
)
