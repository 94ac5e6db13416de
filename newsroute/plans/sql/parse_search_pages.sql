WITH pages AS (
  SELECT page_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM search_pages
)
SELECT page_id,
  coalesce(json_type(j, '$.response') = 'OBJECT', false) AS parsed,
  CASE WHEN json_type(j, '$.response') = 'OBJECT' THEN json_extract_string(j, '$.response.status') END AS status,
  CASE WHEN json_type(j, '$.response.results') = 'ARRAY'
       THEN CAST(json_array_length(j, '$.response.results') AS INTEGER) END AS results
FROM pages
