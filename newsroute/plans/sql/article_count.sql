{prediction_log}
SELECT CAST(NULL AS VARCHAR) AS section, CAST(count(*) AS BIGINT) AS articles FROM named
