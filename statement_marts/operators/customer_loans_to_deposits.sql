-- Customer loans over customer deposits per bank, date and account (DuckDB).
WITH g AS (
  SELECT Bank, Date,
         CASE WHEN contains(Type, 'Consolidated') THEN 'Consolidated' ELSE 'Normal' END AS Account,
         SUM(CASE WHEN IndicatorName = 'CustomersLoans' THEN IndicatorValue ELSE 0.0 END) AS CustomerLoans,
         SUM(CASE WHEN IndicatorName = 'CustomersCredit' THEN IndicatorValue ELSE 0.0 END) AS CustomerDeposits
  FROM staging_facts GROUP BY ALL)
SELECT *, round_even(CustomerLoans / NULLIF(CustomerDeposits, 0) * 10000, 0) / 10000 + 0.0 AS CustomerLoansToDeposits
FROM g
