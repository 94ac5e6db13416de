WITH d AS (
  SELECT "partition", "offset", value, try(decode(value)) AS s FROM topic_records
), p AS (
  SELECT "partition", "offset", value, s, string_split(s, '|') AS parts FROM d
), decoded AS (
  SELECT "partition", "offset",
    CASE WHEN value IS NULL THEN 'null_value' WHEN s IS NULL THEN 'invalid_utf8'
         WHEN len(parts) < 3 THEN 'too_few_fields' END AS reason,
    parts
  FROM p
), typed AS (
  SELECT "partition", "offset", reason,
    CASE WHEN reason IS NULL AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[1]) AS BIGINT) END AS id,
    CASE WHEN reason IS NULL THEN parts[2] END AS text,
    CASE WHEN reason IS NULL AND regexp_full_match(trim(parts[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS l
  FROM decoded
), messages AS (
  SELECT "partition", "offset", id, text, CASE WHEN isfinite(l) THEN l END AS label, reason FROM typed
)
SELECT "partition", "offset", id, text, label, reason FROM messages
