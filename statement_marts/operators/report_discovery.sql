-- Workbooks in every inbox folder with rule key and bank name (DuckDB).
SELECT file_id, path, file_name, substr(file_name, 1, 3) AS rule_key,
       split_part(file_name, 'Q', 1) AS Bank
FROM report_files WHERE file_name LIKE '%.xlsx'
