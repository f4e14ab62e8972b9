-- requires: _star
SELECT 'fact_coffee' AS table_name, 'year_range' AS rule, count(*) FILTER (WHERE NOT (market_year BETWEEN 1960 AND 2035)) AS violations FROM fact
UNION ALL SELECT 'fact_coffee', 'production_non_negative', count(*) FILTER (WHERE production_kg < 0) FROM fact
UNION ALL SELECT 'fact_coffee', 'consumption_non_negative', count(*) FILTER (WHERE domestic_consumption_kg < 0) FROM fact
UNION ALL SELECT 'fact_population', 'year_range', count(*) FILTER (WHERE NOT (year BETWEEN 1960 AND 2035)) FROM popfact
UNION ALL SELECT 'fact_population', 'population_non_negative', count(*) FILTER (WHERE population < 0) FROM popfact
