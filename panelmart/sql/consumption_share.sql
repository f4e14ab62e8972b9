-- requires: _star
SELECT iso3, market_year AS year, domestic_consumption_kg,
       CAST(sum(domestic_consumption_kg) OVER (PARTITION BY market_year) AS DECIMAL(38,4)) AS world_consumption_kg,
       CASE WHEN domestic_consumption_kg IS NOT NULL AND sum(domestic_consumption_kg) OVER (PARTITION BY market_year) > 0
            THEN CAST(domestic_consumption_kg AS DOUBLE) / CAST(sum(domestic_consumption_kg) OVER (PARTITION BY market_year) AS DOUBLE) END AS share
FROM fact
