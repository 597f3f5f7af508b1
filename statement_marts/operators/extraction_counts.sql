-- Cells, triples and matches per cleaned sheet (DuckDB).
SELECT file_name, sheet, COUNT(*) AS cells, COUNT(*) // 3 AS triples, greatest(COUNT(*) // 3 - 1, 0) AS matches
FROM cleaned_cells GROUP BY file_name, sheet
