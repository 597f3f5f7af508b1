-- The newest row of each fact key (DuckDB).
SELECT Bank, Type, IndicatorName, Date,
       arg_max(IndicatorValue, (loaded_at, IndicatorValue)) AS IndicatorValue,
       max(loaded_at) AS loaded_at
FROM staging_facts GROUP BY Bank, Type, IndicatorName, Date
