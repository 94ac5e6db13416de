{prediction_log}
SELECT pairs, accuracy, error_rate, weighted_recall, weighted_precision, weighted_f1 FROM summary
