WITH pages AS (
  SELECT page_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM search_pages
), ok AS (
  SELECT page_id, fetched_at, CAST(json_extract(j, '$.response.results') AS JSON[]) AS arr
  FROM pages
  WHERE json_type(j, '$.response') = 'OBJECT'
    AND json_extract_string(j, '$.response.status') = 'ok'
    AND json_type(j, '$.response.results') = 'ARRAY'
), results AS (
  SELECT page_id, fetched_at, unnest(generate_series(0, len(arr) - 1)) AS pos, unnest(arr) AS r FROM ok
), articles AS (
  SELECT page_id, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(r, '$.id') AS article_id,
    json_extract_string(r, '$.sectionName') AS section_name,
    CASE WHEN regexp_full_match(json_extract_string(r, '$.webPublicationDate'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(json_extract_string(r, '$.webPublicationDate') AS TIMESTAMPTZ) END AS published_at,
    json_extract_string(r, '$.fields.headline') AS headline,
    json_extract_string(r, '$.fields.bodyText') AS body_text,
    json_extract_string(r, '$.fields.trailText') AS trail_text
  FROM results
), latest AS (
  SELECT section_name AS section, published_at FROM articles WHERE article_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), known AS (
  SELECT l.* FROM latest l JOIN section_codes c USING (section) WHERE published_at IS NOT NULL
), marked AS (
  SELECT *, published_at - lag(published_at) OVER (PARTITION BY section ORDER BY published_at) > INTERVAL 6 HOUR AS begins FROM known
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY section ORDER BY published_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT section, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS articles FROM numbered GROUP BY section, burst
