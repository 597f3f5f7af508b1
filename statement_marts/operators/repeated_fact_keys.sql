-- Fact keys stored more than once (DuckDB).
SELECT Bank, Type, IndicatorName, Date, COUNT(*) AS rows, COUNT(DISTINCT IndicatorValue) AS distinct_values,
       arg_min(IndicatorValue, (loaded_at, IndicatorValue)) AS first_value,
       arg_max(IndicatorValue, (loaded_at, IndicatorValue)) AS last_value
FROM staging_facts GROUP BY Bank, Type, IndicatorName, Date HAVING COUNT(*) > 1
