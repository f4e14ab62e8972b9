-- requires: _star
SELECT market_year AS year,
       CAST(sum(production_kg) AS DECIMAL(38,4)) AS total_production_kg,
       list(iso3 ORDER BY production_kg DESC, iso3) FILTER (WHERE rk <= 2) AS top_codes,
       CAST(sum(production_kg) FILTER (WHERE rk <= 2) AS DECIMAL(38,4)) AS top_production_kg,
       CASE WHEN sum(production_kg) > 0
            THEN CAST(sum(production_kg) FILTER (WHERE rk <= 2) AS DOUBLE) / CAST(sum(production_kg) AS DOUBLE) END AS top_share
FROM (SELECT *, row_number() OVER (PARTITION BY market_year ORDER BY production_kg DESC, iso3) AS rk
      FROM fact WHERE production_kg IS NOT NULL)
GROUP BY market_year
