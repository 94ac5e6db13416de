{prediction_log}
SELECT CAST(k.code AS INTEGER) AS code, s.section, CAST(k.n AS BIGINT) AS support, CAST(k.p AS BIGINT) AS predicted,
  CAST(k.tp AS BIGINT) AS correct,
  CASE WHEN k.p > 0 THEN k.tp / k.p END AS precision,
  CASE WHEN k.n > 0 THEN k.tp / k.n END AS recall,
  2.0 * k.tp / (k.n + k.p) AS f1
FROM classes k LEFT JOIN section_codes s ON s.code = k.code
