-- needs: intermediate_metrics, balance_sheet_mart
-- ROE z-scores against peers of the same date and account (DuckDB).
WITH r AS (SELECT Bank, Date, Account, ROE FROM balance_sheet_mart WHERE ROE IS NOT NULL),
s AS (SELECT Date, Account, avg(ROE) AS mu, stddev_pop(ROE) AS sd FROM r GROUP BY Date, Account),
z AS (SELECT r.Bank, r.Date, r.Account, r.ROE, CASE WHEN s.sd <> 0 THEN (r.ROE - s.mu) / s.sd END AS z
      FROM r JOIN s USING (Date, Account))
SELECT *, coalesce(abs(z) > 3, false) AS outlier FROM z
