{prediction_log}
SELECT id, text, prediction AS code FROM log WHERE label = prediction
