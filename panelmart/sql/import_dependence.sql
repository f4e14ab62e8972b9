-- requires: _star
SELECT iso3, market_year AS year, imports_kg, domestic_consumption_kg,
       CASE WHEN domestic_consumption_kg > 0 AND imports_kg IS NOT NULL
            THEN CAST(imports_kg AS DOUBLE) / CAST(domestic_consumption_kg AS DOUBLE) END AS import_dependence
FROM fact
