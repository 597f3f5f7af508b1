-- Every staging_facts row twice, with its month partition value (DuckDB).
SELECT IndicatorName, Date, IndicatorValue, Bank, Type, loaded_at,
       CAST(year(Date) * 100 + month(Date) AS INTEGER) AS YearMonth
FROM staging_facts
UNION ALL
SELECT IndicatorName, Date, IndicatorValue, Bank, Type, loaded_at,
       CAST(year(Date) * 100 + month(Date) AS INTEGER) AS YearMonth
FROM staging_facts
