-- needs: intermediate_metrics, balance_sheet_mart
-- Each bank's latest balance sheet ratios per account (DuckDB).
SELECT Bank, Account, Date, TotalAssets, ROA, ROE, Leverage, EquityRatio, LoanstoDeposits
FROM (SELECT *, row_number() OVER (PARTITION BY Bank, Account ORDER BY Date DESC) AS rn FROM balance_sheet_mart)
WHERE rn = 1
