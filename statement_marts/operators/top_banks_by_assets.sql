-- needs: intermediate_metrics
-- Ten largest banks by total assets per date and account (DuckDB).
SELECT Date, Account, rank, Bank, TotalAssets FROM (
  SELECT Date, Account, Bank, TotalAssets,
         CAST(row_number() OVER (PARTITION BY Date, Account ORDER BY TotalAssets DESC, Bank COLLATE "C") AS INTEGER) AS rank
  FROM intermediate_metrics)
WHERE rank <= 10
