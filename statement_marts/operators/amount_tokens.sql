-- Every distinct token under the scan and load amount grammars (DuckDB).
WITH t AS (SELECT DISTINCT trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS token FROM sheet_cells WHERE text IS NOT NULL),
s AS (SELECT token, regexp_replace(token, '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g') AS squeezed FROM t)
SELECT token,
       regexp_full_match(replace(replace(token, ' ', ''), ',', ''), '-?([0-9]+|\([0-9]+\))') AS is_amount,
       CASE WHEN regexp_full_match(squeezed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(squeezed AS DOUBLE) ELSE 0.0 END AS amount
FROM s
