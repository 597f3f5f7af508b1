-- Cells whose text differs from the same report's delivery before (DuckDB).
WITH deliveries AS (
  SELECT file_id, lag(file_id) OVER (
    PARTITION BY file_name, CASE WHEN contains(path, '/entity=') THEN regexp_extract(path, '/entity=([^/]*)/', 1) END
    ORDER BY received_at, file_id) AS previous_file_id
  FROM report_files WHERE file_name LIKE '%.xlsx'),
pairs AS (SELECT * FROM deliveries WHERE previous_file_id IS NOT NULL),
texts AS (SELECT DISTINCT file_id, sheet, row, col, text FROM sheet_cells WHERE text IS NOT NULL),
newer AS (SELECT p.*, sheet, row, col, text FROM pairs p JOIN texts USING (file_id)),
older AS (SELECT p.*, sheet, row, col, text FROM pairs p JOIN texts t ON t.file_id = p.previous_file_id)
SELECT file_id, previous_file_id, sheet, row, col,
  CASE WHEN o.text IS NULL THEN 'added' WHEN n.text IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.text AS old_text, n.text AS new_text
FROM newer n FULL JOIN older o USING (file_id, previous_file_id, sheet, row, col)
WHERE o.text IS DISTINCT FROM n.text
