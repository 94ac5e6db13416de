WITH raw AS (
  SELECT * FROM training_rows
  WHERE NOT (coalesce(id = 'id', false) AND coalesce(text = 'text', false) AND coalesce(label = 'label', false))
), nums AS (
  SELECT
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
    text,
    CASE WHEN regexp_full_match(trim(label), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(label) AS DOUBLE) END AS l,
    label AS raw_label
  FROM raw
), corpus AS (
  SELECT id, text, CASE WHEN isfinite(l) THEN l END AS label, raw_label FROM nums
), judged AS (
  SELECT id, text, label, raw_label,
    CASE WHEN text IS NULL THEN 'null_text'
         WHEN label IS NULL THEN 'bad_label'
         WHEN label NOT IN (SELECT CAST(code AS DOUBLE) FROM section_codes) THEN 'unknown_label' END AS reason
  FROM corpus
), trainable AS (
  SELECT id, text, label FROM judged WHERE reason IS NULL
)
SELECT c.code, c.section, CAST(count(t.label) AS BIGINT) AS rows,
  CASE WHEN sum(count(t.label)) OVER () > 0 THEN count(t.label) / sum(count(t.label)) OVER () END AS share
FROM section_codes c LEFT JOIN trainable t ON t.label = c.code GROUP BY c.code, c.section
