-- Workbooks received more than 90 days after their quarter ended (DuckDB).
WITH n AS (
  SELECT file_id, file_name, received_at,
         regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 1) AS bank,
         CAST(regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 3) AS INTEGER) AS year,
         CAST(regexp_extract(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$', 2) AS INTEGER) AS quarter
  FROM report_files WHERE regexp_full_match(file_name, '^(.+?)Q([1-4])([0-9]{4})[.]xlsx$')),
d AS (SELECT *, CAST(floor(epoch(received_at - CAST(last_day(make_date(year, quarter * 3, 1)) AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late FROM n)
SELECT file_id, file_name, bank, year, quarter, received_at, days_late FROM d WHERE days_late > 90
