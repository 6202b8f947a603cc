-- Family folder of every file below a folder; loose top-level files have none.
SELECT path, split_part(path, '/', 1) AS family
FROM binaries
WHERE contains(path, '/')
