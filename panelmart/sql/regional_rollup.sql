-- requires: _marts
, placed AS (
  SELECT p.iso3, d.continent, d.region, p.market_year AS year, p.domestic_consumption_kg AS kg, p.population, p.kg_per_capita
  FROM panel p LEFT JOIN dim d ON d.iso3 = p.iso3
),
levels AS (
  SELECT 'region' AS level, continent, region, year, kg, population, kg_per_capita FROM placed
  UNION ALL SELECT 'continent', continent, NULL, year, kg, population, kg_per_capita FROM placed
  UNION ALL SELECT 'world', NULL, NULL, year, kg, population, kg_per_capita FROM placed
)
SELECT level, continent, region, year, count(*) AS n_codes, CAST(sum(kg) AS DECIMAL(38,4)) AS consumption_kg,
  CAST(sum(population) FILTER (WHERE kg_per_capita IS NOT NULL) AS BIGINT) AS population,
  CAST(sum(kg) FILTER (WHERE kg_per_capita IS NOT NULL) AS DOUBLE) / sum(population) FILTER (WHERE kg_per_capita IS NOT NULL) AS kg_per_capita
FROM levels GROUP BY level, continent, region, year
