-- requires: _star
SELECT iso3, market_year AS year, domestic_consumption_kg,
       CAST(coalesce(beginning_stocks_kg, 0) + coalesce(production_kg, 0) + coalesce(imports_kg, 0)
            - coalesce(exports_kg, 0) - coalesce(ending_stocks_kg, 0) AS DECIMAL(38,4)) AS apparent_consumption_kg,
       CAST(domestic_consumption_kg - (coalesce(beginning_stocks_kg, 0) + coalesce(production_kg, 0) + coalesce(imports_kg, 0)
            - coalesce(exports_kg, 0) - coalesce(ending_stocks_kg, 0)) AS DECIMAL(38,4)) AS gap_kg
FROM fact
