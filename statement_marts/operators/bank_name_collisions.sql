-- Where the text before the first Q is not the bank's name (DuckDB).
WITH n AS (
  SELECT regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 1) AS full_bank,
         split_part(file_name, 'Q', 1) AS parsed
  FROM report_files
  WHERE regexp_full_match(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$') AND NOT starts_with(file_name, '~$')),
p AS (SELECT parsed, full_bank, COUNT(*) AS files FROM n GROUP BY ALL),
s AS (SELECT parsed, COUNT(DISTINCT full_bank) AS shared FROM n GROUP BY parsed)
SELECT p.parsed, p.full_bank, p.files, s.shared FROM p JOIN s USING (parsed) WHERE p.parsed <> p.full_bank
