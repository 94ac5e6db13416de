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
), kept AS (
  SELECT a.*, c.code,
    CAST(floor(datediff('day', DATE '2026-01-05', CAST(timezone('UTC', a.published_at) AS DATE)) / 7) AS INTEGER) AS period
  FROM articles a JOIN section_codes c ON a.section_name = c.section
  WHERE a.headline IS NOT NULL AND a.body_text IS NOT NULL AND a.trail_text IS NOT NULL AND a.published_at IS NOT NULL
), collected AS (
  SELECT page_id, pos, period,
    CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1 AS BIGINT) AS id,
    regexp_replace(headline, '[^a-zA-Z0-9]+', ' ', 'g') || ' ' || regexp_replace(body_text, '[^a-zA-Z0-9]+', ' ', 'g')
      || ' ' || regexp_replace(trail_text, '[^a-zA-Z0-9]+', ' ', 'g') AS text,
    CAST(code AS DOUBLE) AS label
  FROM kept WHERE period >= 0 AND period < 10
)
SELECT CAST(g.period AS INTEGER) AS period, c.section, CAST(count(k.pos) AS BIGINT) AS articles
FROM section_codes c CROSS JOIN range(0, 10) g(period)
LEFT JOIN collected k ON k.period = g.period AND CAST(k.label AS INTEGER) = c.code
GROUP BY g.period, c.section
