-- needs: intermediate_metrics
-- Calendar YoY/QoQ growth by self-join on the quarter number (DuckDB).
WITH m AS (SELECT *, Year * 4 + Quarter AS q FROM intermediate_metrics),
rep AS (SELECT Bank, Account, q, arg_max(PNB, Date) AS PNB, arg_max(NetResults, Date) AS NetResults
        FROM m GROUP BY Bank, Account, q)
SELECT m.Bank, m.Date, m.Account,
       round_even((m.PNB - y.PNB) / NULLIF(y.PNB, 0) * 10000, 0) / 10000 + 0.0 AS PNBGrowthYoY,
       round_even((m.PNB - p.PNB) / NULLIF(p.PNB, 0) * 10000, 0) / 10000 + 0.0 AS PNBGrowthQoQ,
       round_even((m.NetResults - y.NetResults) / NULLIF(y.NetResults, 0) * 10000, 0) / 10000 + 0.0 AS NetResultsGrowthYoY,
       round_even((m.NetResults - p.NetResults) / NULLIF(p.NetResults, 0) * 10000, 0) / 10000 + 0.0 AS NetResultsGrowthQoQ
FROM m
LEFT JOIN rep y ON y.Bank = m.Bank AND y.Account = m.Account AND y.q = m.q - 4
LEFT JOIN rep p ON p.Bank = m.Bank AND p.Account = m.Account AND p.q = m.q - 1
