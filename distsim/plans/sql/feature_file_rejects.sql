SELECT row_no, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank' ELSE 'field_count' END AS reason, line AS raw
FROM feature_fields WHERE regexp_full_match(line, '\s*') OR len(fields) <> 27
