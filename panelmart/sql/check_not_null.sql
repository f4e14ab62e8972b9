-- requires: _star
SELECT 'dim_country' AS table_name, 'iso3' AS column_name, count(*) FILTER (WHERE iso3 IS NULL) AS null_count FROM dim
UNION ALL SELECT 'dim_country', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dim
UNION ALL SELECT 'fact_coffee', 'iso3', count(*) FILTER (WHERE iso3 IS NULL) FROM fact
UNION ALL SELECT 'fact_coffee', 'market_year', count(*) FILTER (WHERE market_year IS NULL) FROM fact
UNION ALL SELECT 'fact_population', 'iso3', count(*) FILTER (WHERE iso3 IS NULL) FROM popfact
UNION ALL SELECT 'fact_population', 'year', count(*) FILTER (WHERE year IS NULL) FROM popfact
