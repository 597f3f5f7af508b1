-- Quarters with no workbook between a bank's first and last (DuckDB).
WITH n AS (
  SELECT DISTINCT regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 1) AS bank,
         CAST(regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 3) AS INTEGER) * 4
         + CAST(regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 2) AS INTEGER) AS q
  FROM report_files
  WHERE regexp_full_match(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$') AND NOT starts_with(file_name, '~$')),
s AS (SELECT bank, min(q) AS lo, max(q) AS hi FROM n GROUP BY bank),
e AS (SELECT bank, unnest(range(lo + 1, hi)) AS q FROM s)
SELECT bank, CAST((q - 1) // 4 AS INTEGER) AS year, CAST((q - 1) % 4 + 1 AS INTEGER) AS quarter
FROM e WHERE (bank, q) NOT IN (SELECT (bank, q) FROM n)
