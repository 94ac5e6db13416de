{prediction_log}
SELECT raw_prediction, CAST(count(*) AS BIGINT) AS rows FROM log
WHERE prediction IS NULL OR prediction NOT IN (SELECT code FROM section_codes) GROUP BY raw_prediction
