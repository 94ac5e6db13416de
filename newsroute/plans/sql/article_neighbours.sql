{prediction_log}
SELECT section, CAST(position AS INTEGER) AS position, id, text,
  CASE WHEN position = 0 THEN text ELSE lag(text) OVER w END AS prev_text,
  CASE WHEN position = size - 1 THEN text ELSE lead(text) OVER w END AS next_text,
  CAST(size AS BIGINT) AS size
FROM (
  SELECT section, id, text,
    row_number() OVER (PARTITION BY section ORDER BY id NULLS FIRST, text NULLS FIRST) - 1 AS position,
    count(*) OVER (PARTITION BY section) AS size
  FROM named
) WINDOW w AS (PARTITION BY section ORDER BY position)
