-- needs: intermediate_metrics
-- Balance sheet identity per bank, date and account (DuckDB).
SELECT Bank, Date, Account, TotalAssets, TotalLiabilities,
       TotalAssets - TotalLiabilities AS gap, TotalAssets - TotalLiabilities = 0 AS balanced
FROM intermediate_metrics
