-- Matching form of every distinct cell text (DuckDB).
SELECT text, trim(regexp_replace(replace(replace(replace(regexp_replace(lower(trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '^[^a-zA-Z0-9]+', ''), '.', ''), '+/-', ''), '±', ''), '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS label_norm
FROM (SELECT DISTINCT text FROM sheet_cells WHERE text IS NOT NULL)
