"""Input tables, rule JSON, workbook decoding and the staging table."""
