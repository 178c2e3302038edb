SELECT line_id, head_pos, dep_pos, lexeme, feature, count, first_arc FROM arcs WHERE variant = 'pos'
