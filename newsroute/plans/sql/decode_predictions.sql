{prediction_log}
SELECT id, text, section FROM named
