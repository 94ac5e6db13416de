{prediction_log}
SELECT CAST(position AS INTEGER) AS position, id, text FROM (
  SELECT id, text, row_number() OVER (ORDER BY id NULLS FIRST, text NULLS FIRST) - 1 AS position,
         count(*) OVER () AS n
  FROM named WHERE section = 'Regional affairs'
) WHERE position = least(greatest(0, 0), n - 1)
