WITH t AS (
  SELECT DISTINCT text FROM training_rows WHERE text IS NOT NULL
), s AS (
  SELECT text, regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]') AS parts FROM t
)
SELECT text,
  CASE WHEN text = '' THEN [''] ELSE
    list_slice(parts, 1, coalesce(list_max(list_filter(
      list_transform(generate_series(1, len(parts)), lambda i: CASE WHEN parts[i] <> '' THEN i END), lambda x: x IS NOT NULL)), 0))
  END AS words
FROM s
