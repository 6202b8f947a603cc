-- Every pair of paths whose import token sets have Jaccard similarity of at least 0.8 (all pairs compared).
WITH resolved AS (
  SELECT e.path, e.dll, coalesce(e.func, o.func, CASE WHEN e.ordinal IS NOT NULL THEN 'ord' || e.ordinal END) AS name
  FROM import_entries e
  LEFT JOIN (SELECT DISTINCT lower(dll) AS dll, ordinal, func FROM ordinal_names) o
    ON e.func IS NULL AND lower(e.dll) = o.dll AND e.ordinal = o.ordinal
), sets AS (
  SELECT path, list_distinct(list(regexp_replace(lower(dll), '\.(dll|ocx|sys)$', '') || '.' || lower(name))) AS t
  FROM resolved
  GROUP BY path
), pairs AS (
  SELECT a.path AS path_a, b.path AS path_b,
         len(list_intersect(a.t, b.t)) AS inter,
         len(list_distinct(list_concat(a.t, b.t))) AS uni
  FROM sets a JOIN sets b ON a.path < b.path
)
SELECT path_a, path_b, inter / uni AS jaccard
FROM pairs
WHERE uni > 0 AND inter * 5 >= uni * 4
