{prediction_log}
SELECT section, CAST(count(*) AS BIGINT) AS articles FROM named GROUP BY section
