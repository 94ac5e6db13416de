{prediction_log}
SELECT section, articles, CAST(row_number() OVER (ORDER BY section COLLATE "binary" DESC) AS INTEGER) AS rank
FROM (SELECT section, CAST(count(*) AS BIGINT) AS articles FROM named GROUP BY section)
