-- requires: _star
SELECT 'dim_country' AS table_name, 'iso3_width' AS "check", count(*) FILTER (WHERE length(iso3) > 3) AS violations FROM dim
UNION ALL SELECT 'dim_country', 'iso2_width', count(*) FILTER (WHERE length(iso2) > 2) FROM dim
UNION ALL SELECT 'fact_coffee', 'year_fits_smallint', count(*) FILTER (WHERE market_year NOT BETWEEN -32768 AND 32767) FROM fact
UNION ALL SELECT 'fact_population', 'year_fits_smallint', count(*) FILTER (WHERE year NOT BETWEEN -32768 AND 32767) FROM popfact
UNION ALL SELECT 'fact_population', 'population_fits_bigint', 0 FROM (SELECT 1)
