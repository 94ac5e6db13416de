{prediction_log}
SELECT code, section FROM section_codes
WHERE code NOT IN (SELECT prediction FROM log WHERE prediction IS NOT NULL)
