-- One row per value entry of every usable report with a values list, dashes turned NULL.
WITH raw AS (
  SELECT lower(sha256) AS sha256, scanned_at, report,
         CASE
           WHEN report IS NULL OR trim(report) = '' THEN 'null'
           WHEN NOT json_valid(report) OR json_type(CAST(report AS JSON)) <> 'OBJECT' THEN 'malformed'
           WHEN json_extract(report, '$.detects') IS NULL OR json_type(json_extract(report, '$.detects')) = 'NULL'
             THEN 'no_detects'
           WHEN json_type(json_extract(report, '$.detects')) <> 'ARRAY' THEN 'malformed'
           WHEN json_array_length(json_extract(report, '$.detects')) <> 1 THEN 'detects_count'
         END AS error
  FROM detector_reports
), parsed AS (
  SELECT sha256, scanned_at, error, report,
         CASE WHEN error IS NULL THEN json_extract(report, '$.detects[0]') END AS d
  FROM raw
),
ingested AS (
SELECT sha256, scanned_at,
       json_extract_string(d, '$.filetype') AS filetype,
       CASE WHEN json_type(json_extract(d, '$.values')) = 'ARRAY' THEN
         list_transform(
           range(CAST(json_array_length(json_extract(d, '$.values')) AS BIGINT)),
           lambda i: {'type': json_extract_string(d, '$.values[' || i || '].type'),
                 'name': json_extract_string(d, '$.values[' || i || '].name'),
                 'version': nullif(json_extract_string(d, '$.values[' || i || '].version'), '-'),
                 'options': nullif(json_extract_string(d, '$.values[' || i || '].options'), '-')})
       END AS "values",
       error, report
FROM parsed
)
SELECT sha256, scanned_at, CAST(pos AS INTEGER) AS pos, v.type, v.name, v.version, v.options
FROM (
  SELECT sha256, scanned_at, unnest(range(CAST(len("values") AS BIGINT))) AS pos, "values"
  FROM ingested
  WHERE error IS NULL AND "values" IS NOT NULL
) x, LATERAL (SELECT x."values"[x.pos + 1] AS v)
