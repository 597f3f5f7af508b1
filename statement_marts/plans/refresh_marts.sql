-- Rows written to each mart: one per distinct (Bank, Date, Account) (DuckDB).
WITH k AS (SELECT DISTINCT Bank, Date,
                  CASE WHEN contains(Type, 'Consolidated') THEN 'Consolidated' ELSE 'Normal' END AS Account
           FROM staging_facts)
SELECT 'balance_sheet_mart' AS mart, COUNT(*) AS rows FROM k
UNION ALL
SELECT 'income_statement_mart', COUNT(*) FROM k
