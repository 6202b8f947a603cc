-- One row per detection of every record of every valid result array: die values first, then rule matches.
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
SELECT file_name, CAST(record AS INTEGER) AS record, source, CAST(pos AS INTEGER) AS pos,
       json_extract_string(v, '$.type') AS type, json_extract_string(v, '$.name') AS name
FROM entries
