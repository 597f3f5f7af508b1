-- Files whose distinct cell set repeats another file's exactly (DuckDB).
WITH c AS (SELECT DISTINCT file_id, sheet, row, col, kind, text FROM sheet_cells),
f AS (SELECT file_id, string_agg(to_json([sheet, CAST(row AS VARCHAR), CAST(col AS VARCHAR), kind, text]), ',' ORDER BY sheet, row, col, kind, text) AS content
      FROM c GROUP BY file_id),
r AS (SELECT f.file_id, f.content, rf.file_name, rf.received_at FROM f JOIN report_files rf USING (file_id)),
g AS (SELECT content, COUNT(*) AS n, arg_min(file_id, (received_at, file_id)) AS original FROM r GROUP BY content)
SELECT r.file_id, r.file_name, r.received_at, g.original, r.file_id = g.original AS is_original
FROM r JOIN g USING (content) WHERE g.n > 1
