{prediction_log}
SELECT id, text, prediction, label FROM log
