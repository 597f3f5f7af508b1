-- Stored facts dated in 2017 (DuckDB).
SELECT IndicatorName, Date, IndicatorValue, Bank, Type, loaded_at,
       CAST(year(Date) * 100 + month(Date) AS INTEGER) AS YearMonth
FROM staging_facts
WHERE Date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
