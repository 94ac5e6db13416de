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
    json_extract_string(r, '$.sectionName') AS section_name,
    CASE WHEN regexp_full_match(json_extract_string(r, '$.webPublicationDate'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(json_extract_string(r, '$.webPublicationDate') AS TIMESTAMPTZ) END AS published_at,
    json_extract_string(r, '$.fields.headline') AS headline,
    json_extract_string(r, '$.fields.bodyText') AS body_text,
    json_extract_string(r, '$.fields.trailText') AS trail_text
  FROM results
)
, seen AS (
  SELECT section_name AS section, min((fetched_at, page_id, pos)) AS first FROM articles
  WHERE section_name IS NOT NULL GROUP BY section_name
), fresh AS (
  SELECT section, first FROM seen WHERE section NOT IN (SELECT section FROM section_codes)
)
SELECT section, code, false AS is_new FROM section_codes
UNION ALL
SELECT section, CAST((SELECT max(code) FROM section_codes) + row_number() OVER (ORDER BY first) AS INTEGER) AS code, true AS is_new
FROM fresh
