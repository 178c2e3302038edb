SELECT label, attr, value, n, log_prob FROM nb_nominal
