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
), judged AS (
  SELECT a.page_id,
    CASE WHEN a.section_name IS NULL OR a.headline IS NULL OR a.body_text IS NULL OR a.trail_text IS NULL
              OR a.published_at IS NULL THEN 'rejected'
         WHEN c.code IS NULL THEN 'unknown'
         WHEN a.published_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND a.published_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
         THEN 'published' ELSE 'out_of_range' END AS outcome
  FROM articles a LEFT JOIN section_codes c ON a.section_name = c.section
)
SELECT p.page_id,
  CAST(count(j.outcome) AS INTEGER) AS results,
  CAST(count(*) FILTER (WHERE j.outcome = 'rejected') AS INTEGER) AS rejected,
  CAST(count(*) FILTER (WHERE j.outcome = 'unknown') AS INTEGER) AS unknown_section,
  CAST(count(*) FILTER (WHERE j.outcome = 'out_of_range') AS INTEGER) AS out_of_range,
  CAST(count(*) FILTER (WHERE j.outcome = 'published') AS INTEGER) AS published
FROM search_pages p LEFT JOIN judged j ON j.page_id = p.page_id
GROUP BY p.page_id
