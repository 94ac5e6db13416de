{prediction_log}
SELECT pairs, weighted_recall FROM summary
