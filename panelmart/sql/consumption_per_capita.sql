-- requires: _marts
SELECT iso3, country_name, continent, market_year AS year, domestic_consumption_kg, population, kg_per_capita FROM panel
