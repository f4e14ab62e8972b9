-- requires: _star
panel AS (
  SELECT f.*, d.country_name, d.continent, p.population,
         CASE WHEN p.population > 0 THEN CAST(f.domestic_consumption_kg AS DOUBLE) / CAST(p.population AS DOUBLE) END AS kg_per_capita,
         lag(f.domestic_consumption_kg, 5) OVER (PARTITION BY f.iso3 ORDER BY f.market_year) AS consumption_5y_ago
  FROM fact f LEFT JOIN dim d USING (iso3) LEFT JOIN popfact p ON p.iso3 = f.iso3 AND p.year = f.market_year
),
panel_growth AS (
  SELECT *, CASE WHEN consumption_5y_ago > 0 AND domestic_consumption_kg >= 0
                 THEN pow(CAST(domestic_consumption_kg AS DOUBLE) / CAST(consumption_5y_ago AS DOUBLE), 0.2) - 1 END AS cagr_5y
  FROM panel
),
card_base AS (
  SELECT iso3, country_name, continent, market_year AS latest_year, domestic_consumption_kg AS market_size_kg,
         kg_per_capita, population, cagr_5y, coalesce(cagr_5y, 0.0) AS g
  FROM panel_growth QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY market_year DESC) = 1
),
scorecard AS (
  SELECT iso3, country_name, continent, latest_year, market_size_kg, kg_per_capita, population, cagr_5y,
    CASE WHEN max(market_size_kg) OVER () <> min(market_size_kg) OVER ()
         THEN (CAST(market_size_kg AS DOUBLE) - CAST(min(market_size_kg) OVER () AS DOUBLE))
              / (CAST(max(market_size_kg) OVER () AS DOUBLE) - CAST(min(market_size_kg) OVER () AS DOUBLE)) END AS size_score,
    CASE WHEN max(g) OVER () <> min(g) OVER () THEN (g - min(g) OVER ()) / (max(g) OVER () - min(g) OVER ()) END AS growth_score,
    CASE WHEN max(population) OVER () <> min(population) OVER ()
         THEN (CAST(population AS DOUBLE) - CAST(min(population) OVER () AS DOUBLE))
              / (CAST(max(population) OVER () AS DOUBLE) - CAST(min(population) OVER () AS DOUBLE)) END AS population_score
  FROM card_base
),
have_pc AS (SELECT * FROM panel WHERE kg_per_capita IS NOT NULL),
pcg AS (
  SELECT h.iso3, h.country_name, h.continent, h.population, b.kg_per_capita AS per_capita_5y_ago,
         h.kg_per_capita AS per_capita_now,
         CASE WHEN b.kg_per_capita > 0 THEN h.kg_per_capita / b.kg_per_capita - 1 END AS per_capita_growth_5y
  FROM (SELECT * FROM have_pc QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY market_year DESC) = 1) h
  LEFT JOIN have_pc b ON b.iso3 = h.iso3 AND b.market_year = h.market_year - 5
),
trend AS (
  SELECT market_year AS year, CAST(sum(domestic_consumption_kg) AS DECIMAL(38,4)) AS world_consumption_kg,
         CAST(sum(production_kg) AS DECIMAL(38,4)) AS world_production_kg
  FROM fact GROUP BY market_year
)
