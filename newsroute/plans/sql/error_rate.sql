{prediction_log}
SELECT pairs, error_rate FROM summary
