-- One row per distinct fact with its earliest load time (DuckDB).
SELECT IndicatorName, Date, IndicatorValue, Bank, Type, min(loaded_at) AS loaded_at
FROM staging_facts GROUP BY IndicatorName, Date, IndicatorValue, Bank, Type
