-- Distinct import tokens of each path, sorted, and their number.
WITH resolved AS (
  SELECT e.path, e.dll_pos, e.func_pos, e.dll,
         coalesce(e.func, o.func, CASE WHEN e.ordinal IS NOT NULL THEN 'ord' || e.ordinal END) AS name
  FROM import_entries e
  LEFT JOIN (SELECT DISTINCT lower(dll) AS dll, ordinal, func FROM ordinal_names) o
    ON e.func IS NULL AND lower(e.dll) = o.dll AND e.ordinal = o.ordinal
), tokens AS (
  SELECT path, regexp_replace(lower(dll), '\.(dll|ocx|sys)$', '') || '.' || lower(name) AS token
  FROM resolved
)
SELECT path, list_sort(list_distinct(list(token))) AS tokens, len(list_distinct(list(token)))::INTEGER AS n_tokens
FROM tokens
GROUP BY path
