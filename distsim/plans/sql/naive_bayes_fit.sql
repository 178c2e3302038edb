SELECT label, attr, n, mean, sd, log_prior FROM nb_numeric
