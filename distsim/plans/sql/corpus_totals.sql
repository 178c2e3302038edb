SELECT total_l, total_f FROM totals WHERE variant = 'pos'
