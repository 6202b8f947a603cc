-- PE files whose optional-header magic is neither PE32 nor PE32+, typed by their machine field.
WITH b AS (
  SELECT path, content, octet_length(content) AS n FROM binaries
), mz AS (
  SELECT path, content, n,
         CASE WHEN n >= 64 AND hex(content[1:2]) = '4D5A' THEN ('0x' || hex(content[60+4:60+4]) || hex(content[60+3:60+3]) || hex(content[60+2:60+2]) || hex(content[60+1:60+1]))::UBIGINT END AS e
  FROM b
), pe AS (
  SELECT path, content, n, e,
         coalesce(e + 4 <= n AND hex(content[e + 1:e + 4]) = '50450000', false) AS pe_ok
  FROM mz
), fields AS (
  SELECT path, content, n, pe_ok,
         CASE WHEN pe_ok AND e + 26 <= n THEN ('0x' || hex(content[e + 24+2:e + 24+2]) || hex(content[e + 24+1:e + 24+1]))::UBIGINT END AS opt_magic,
         CASE WHEN pe_ok AND e + 6 <= n THEN ('0x' || hex(content[e + 4+2:e + 4+2]) || hex(content[e + 4+1:e + 4+1]))::UBIGINT END AS machine,
         CASE WHEN n >= 5 AND hex(content[1:4]) = '7F454C46' THEN hex(content[5:5]) END AS elf_class
  FROM pe
), typed AS (
  SELECT path, content, machine, opt_magic,
         CASE WHEN pe_ok THEN 'pe' WHEN elf_class IS NOT NULL THEN 'elf' END AS format,
         CASE
           WHEN pe_ok AND opt_magic = 267 THEN 'x86'
           WHEN pe_ok AND opt_magic = 523 THEN 'x64'
           WHEN pe_ok AND machine = 332 THEN 'x86'
           WHEN pe_ok AND machine % 256 = 100 THEN 'x64'
           WHEN elf_class = '01' THEN 'x86'
           WHEN elf_class = '02' THEN 'x64'
         END AS arch
  FROM fields
)
SELECT path, CAST(machine AS BIGINT) AS machine, 'pe' AS format,
       CASE WHEN machine = 332 THEN 'x86' WHEN machine % 256 = 100 THEN 'x64' END AS arch
FROM typed
WHERE format = 'pe' AND opt_magic IS NOT NULL AND opt_magic NOT IN (267, 523)
