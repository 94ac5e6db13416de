{prediction_log}
SELECT pairs, accuracy FROM summary
