{prediction_log}
SELECT id, text FROM named WHERE section = 'Regional affairs'
