{prediction_log}
SELECT label, prediction, rows FROM confusion
