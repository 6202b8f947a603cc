-- Files whose content starts with MZ, 7F 'ELF' or FE ED FA.
SELECT path, length
FROM binaries
WHERE starts_with(hex(content[1:4]), '4D5A')
   OR starts_with(hex(content[1:4]), '7F454C46')
   OR starts_with(hex(content[1:4]), 'FEEDFA')
