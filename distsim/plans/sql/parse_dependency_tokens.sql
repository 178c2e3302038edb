SELECT line_id, pos, word, tag, dep, head, count FROM tokens
