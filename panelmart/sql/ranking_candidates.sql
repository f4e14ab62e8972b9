-- requires: _ranking
SELECT iso3, country_name, continent, population, market_size_kg, kg_per_capita, size_score, growth_score,
       population_score, per_capita_growth_5y
FROM cand WHERE population >= 20000000
