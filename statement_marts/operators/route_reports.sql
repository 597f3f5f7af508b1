-- Accepted when a rule entry names the exact file under its rule key (DuckDB).
SELECT r.file_id, r.file_name,
       EXISTS (SELECT 1 FROM rule_entries e WHERE e.file_name = r.file_name AND e.rule_key = substr(r.file_name, 1, 3)) AS accepted,
       CASE WHEN EXISTS (SELECT 1 FROM rule_entries e WHERE e.file_name = r.file_name AND e.rule_key = substr(r.file_name, 1, 3))
            THEN NULL ELSE 'no rule entry' END AS reason
FROM report_files r WHERE r.file_name LIKE '%.xlsx'
