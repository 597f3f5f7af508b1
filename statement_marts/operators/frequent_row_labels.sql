-- The 20 most frequent row labels per statement type (DuckDB).
WITH c AS (SELECT DISTINCT file_id, sheet, row, col, text FROM sheet_cells WHERE text IS NOT NULL),
t AS (SELECT file_id, sheet, row_number() OVER (PARTITION BY file_id, sheet ORDER BY row, col) - 1 AS pos,
             trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS token FROM c),
s AS (SELECT *, regexp_replace(upper(replace(sheet, ' ', '')), '^CONSOLIDATED', '') AS base FROM t WHERE pos >= 3),
k AS (SELECT CASE base WHEN 'ASSETS' THEN 'Assets' WHEN 'LIABILITIES' THEN 'Liabilities'
                       WHEN 'INCOMESTATEMENT' THEN 'IncomeStatement' END AS stype,
             trim(regexp_replace(replace(replace(replace(regexp_replace(lower(trim(token, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '^[^a-zA-Z0-9]+', ''), '.', ''), '+/-', ''), '±', ''), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS label_norm
      FROM s WHERE base IN ('ASSETS', 'LIABILITIES', 'INCOMESTATEMENT')
        AND NOT regexp_full_match(replace(replace(token, ' ', ''), ',', ''), '-?([0-9]+|\([0-9]+\))')),
g AS (SELECT stype, label_norm, COUNT(*) AS occurrences FROM k WHERE label_norm <> '' GROUP BY ALL)
SELECT stype, rank, label_norm, occurrences FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY stype ORDER BY occurrences DESC, label_norm COLLATE "C") AS INTEGER) AS rank FROM g)
WHERE rank <= 20
