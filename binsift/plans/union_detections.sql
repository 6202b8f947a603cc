-- Per record: the (type, name) pairs of its detector values in order, then of its rule matches.
WITH files AS (
  SELECT file_name, CAST(body AS JSON) AS j
  FROM result_files
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), recs AS (
  SELECT file_name, record, json_extract(j, '$[' || record || ']') AS rec
  FROM (SELECT file_name, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS record FROM files)
), lists AS (
  SELECT file_name, record, 'die' AS source, json_extract(rec, '$.die.values') AS items FROM recs
  UNION ALL
  SELECT file_name, record, 'yara' AS source, json_extract(rec, '$.yara') AS items FROM recs
), entries AS (
  SELECT file_name, record, source, pos, json_extract(items, '$[' || pos || ']') AS v
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(items), 0) AS BIGINT))) AS pos FROM lists)
)
SELECT r.file_name, CAST(r.record AS INTEGER) AS record,
       coalesce(list({'type': json_extract_string(e.v, '$.type'), 'name': json_extract_string(e.v, '$.name')}
                     ORDER BY e.source, e.pos) FILTER (WHERE e.v IS NOT NULL), []) AS detections
FROM recs r
LEFT JOIN entries e ON e.file_name = r.file_name AND e.record = r.record
GROUP BY r.file_name, r.record
