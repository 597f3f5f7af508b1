-- needs: intermediate_metrics
-- Calendar YoY/QoQ growth of total assets by self-join (DuckDB).
WITH m AS (SELECT *, Year * 4 + Quarter AS q FROM intermediate_metrics),
rep AS (SELECT Bank, Account, q, arg_max(TotalAssets, Date) AS TotalAssets FROM m GROUP BY Bank, Account, q)
SELECT m.Bank, m.Date, m.Account, m.TotalAssets,
       round_even((m.TotalAssets - y.TotalAssets) / NULLIF(y.TotalAssets, 0) * 10000, 0) / 10000 + 0.0 AS TotalAssetsGrowthYoY,
       round_even((m.TotalAssets - p.TotalAssets) / NULLIF(p.TotalAssets, 0) * 10000, 0) / 10000 + 0.0 AS TotalAssetsGrowthQoQ
FROM m
LEFT JOIN rep y ON y.Bank = m.Bank AND y.Account = m.Account AND y.q = m.q - 4
LEFT JOIN rep p ON p.Bank = m.Bank AND p.Account = m.Account AND p.q = m.q - 1
