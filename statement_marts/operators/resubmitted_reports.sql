-- Workbook names delivered more than once (DuckDB).
SELECT file_name, COUNT(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM report_files WHERE file_name LIKE '%.xlsx' GROUP BY file_name HAVING COUNT(*) > 1
