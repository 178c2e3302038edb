SELECT line_id, ngram, count FROM corpus_lines
