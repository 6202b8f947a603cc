-- Function name of every import entry; ordinal-only imports are looked up by library and ordinal.
SELECT e.path, e.dll_pos, e.func_pos, e.dll,
       coalesce(e.func, o.func, CASE WHEN e.ordinal IS NOT NULL THEN 'ord' || e.ordinal END) AS name
FROM import_entries e
LEFT JOIN (SELECT DISTINCT lower(dll) AS dll, ordinal, func FROM ordinal_names) o
  ON e.func IS NULL AND lower(e.dll) = o.dll AND e.ordinal = o.ordinal
