-- needs: intermediate_metrics
-- Each bank's share of sector assets and deposits (DuckDB).
SELECT Bank, Date, Account, TotalAssets,
       TotalAssets / NULLIF(SUM(TotalAssets) OVER (PARTITION BY Date, Account), 0) AS AssetShare,
       Deposits,
       Deposits / NULLIF(SUM(Deposits) OVER (PARTITION BY Date, Account), 0) AS DepositShare
FROM intermediate_metrics
