-- The cleaned sheets stored once each (DuckDB).
SELECT DISTINCT file_name, sheet, row, text FROM cleaned_cells
