-- Contents stored under two or more paths, with their paths and families.
SELECT sha256(content) AS sha256,
       count(*) AS files,
       coalesce(list_sort(list_distinct(list(family) FILTER (WHERE family IS NOT NULL))), []) AS families,
       list_sort(list(path)) AS paths
FROM binaries
GROUP BY sha256(content)
HAVING count(*) >= 2
