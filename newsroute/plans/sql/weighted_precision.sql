{prediction_log}
SELECT pairs, weighted_precision FROM summary
