-- Distinct labels of every record and category, sorted by code point.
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
, detections AS (
  SELECT file_name, CAST(record AS INTEGER) AS record, source, CAST(pos AS INTEGER) AS pos,
         CASE
           WHEN upper(json_extract_string(v, '$.type')) IN ('PROTECTOR', 'PROTECTION', 'PACKER') THEN 'PACKER/PROTECTOR'
           WHEN upper(json_extract_string(v, '$.type')) IN ('SFX', 'ARCHIVE') THEN 'SFX/ARCHIVE'
           WHEN upper(json_extract_string(v, '$.type')) IN ('OTHER', 'PLAYER', 'JOINER', 'PATCHER', 'EMULATOR') THEN 'OTHER'
           ELSE upper(json_extract_string(v, '$.type'))
         END AS cat,
         lower(split_part(json_extract_string(v, '$.name'), '(', 1)) AS n
  FROM entries
  WHERE json_extract_string(v, '$.name') IS NOT NULL
), labelled AS (
  SELECT file_name, record, source, pos,
         CASE WHEN cat = 'INSTALLER' AND (starts_with(n, '7-zip') OR starts_with(n, 'zip')) THEN 'SFX/ARCHIVE' ELSE cat END
           AS category,
         CASE
           WHEN cat = 'INSTALLER' AND starts_with(n, 'nullsoft') THEN 'nullsoft'
           WHEN cat = 'INSTALLER' AND starts_with(n, 'inno') THEN 'inno'
           WHEN cat = 'INSTALLER' AND starts_with(n, '7-zip') THEN '7-zip'
           WHEN cat = 'INSTALLER' AND starts_with(n, 'zip') THEN 'zip'
           WHEN cat = 'INSTALLER' THEN replace(n, 'installer', '')
           WHEN cat = 'SFX/ARCHIVE' AND starts_with(n, 'microsoft cabinet') THEN replace(n, ' file', '')
           WHEN cat = 'SFX/ARCHIVE' AND n = 'winrar' THEN 'rar'
           WHEN cat = 'SFX/ARCHIVE' AND starts_with(n, '7-zip') THEN '7-zip'
           WHEN cat = 'SFX/ARCHIVE' AND starts_with(n, 'zip') THEN 'zip'
           WHEN cat = 'OVERLAY' AND starts_with(n, 'inno') THEN 'inno installer data'
           WHEN cat = 'COMPILER' AND starts_with(n, 'microsoft visual c') THEN 'msvc'
           ELSE n
         END AS n2
  FROM detections
), labels AS (
  SELECT file_name, record, category, regexp_replace(n2, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label
  FROM labelled
  WHERE n2 <> 'unknown'
)
SELECT file_name, record, category, list_sort(list_distinct(list(label))) AS labels
FROM labels
GROUP BY file_name, record, category
