-- needs: intermediate_metrics
-- Sector totals per date and account, and per date over both (DuckDB).
SELECT Date, Account, COUNT(DISTINCT Bank) AS banks, SUM(TotalAssets) AS TotalAssets, SUM(Loans) AS Loans,
       SUM(Deposits) AS Deposits, SUM(PNB) AS PNB, SUM(NetResults) AS NetResults
FROM intermediate_metrics GROUP BY Date, Account
UNION ALL
SELECT Date, NULL, COUNT(DISTINCT Bank), SUM(TotalAssets), SUM(Loans), SUM(Deposits), SUM(PNB), SUM(NetResults)
FROM intermediate_metrics GROUP BY Date
