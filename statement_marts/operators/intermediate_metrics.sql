-- Eight metrics per (Bank, Date, Account) from staged facts (DuckDB).
SELECT Bank, Date,
       CAST(year(Date) AS INTEGER) AS Year,
       CAST(quarter(Date) AS INTEGER) AS Quarter,
       SUM(CASE WHEN IndicatorName = 'NetBankingIncome' THEN IndicatorValue ELSE 0.0 END) AS PNB,
       SUM(CASE WHEN IndicatorName = 'NetIncome' THEN IndicatorValue ELSE 0.0 END) AS NetResults,
       ABS(SUM(CASE WHEN IndicatorName = 'OperatingExpenses' THEN IndicatorValue ELSE 0.0 END)) AS OperatingExpenses,
       SUM(CASE WHEN IndicatorName = 'TotalAssets' THEN IndicatorValue ELSE 0.0 END) AS TotalAssets,
       SUM(CASE WHEN IndicatorName = 'TotalLiabilities' THEN IndicatorValue ELSE 0.0 END) AS TotalLiabilities,
       SUM(CASE WHEN IndicatorName = 'PrivateEquity' THEN IndicatorValue ELSE 0.0 END) AS Equity,
       SUM(CASE WHEN IndicatorName IN ('InstitutionsLoans', 'CustomersLoans') THEN IndicatorValue ELSE 0.0 END) AS Loans,
       SUM(CASE WHEN IndicatorName IN ('InstitutionsCredit', 'CustomersCredit') THEN IndicatorValue ELSE 0.0 END) AS Deposits,
       Account
FROM (SELECT *, CASE WHEN contains(Type, 'Consolidated') THEN 'Consolidated' ELSE 'Normal' END AS Account
      FROM staging_facts)
GROUP BY Date, Bank, Account
