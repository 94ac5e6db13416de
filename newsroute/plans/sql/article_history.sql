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
), sightings AS (
  SELECT * FROM articles WHERE article_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id, fetched_at ORDER BY page_id DESC, pos DESC) = 1
), contents AS (
  SELECT *, ROW(section_name, published_at, headline, body_text, trail_text) AS content FROM sightings
), starts AS (
  SELECT * FROM contents
  WINDOW w AS (PARTITION BY article_id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT article_id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
  section_name, published_at, headline, body_text, trail_text
FROM starts WINDOW w AS (PARTITION BY article_id ORDER BY fetched_at)
