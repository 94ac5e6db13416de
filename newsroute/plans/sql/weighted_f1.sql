{prediction_log}
SELECT pairs, weighted_f1 FROM summary
