SELECT row_no, predicted FROM nb_predictions
