-- requires: _star
SELECT 'dim_country' AS table_name, count(*) AS row_count FROM dim
UNION ALL SELECT 'fact_coffee', count(*) FROM fact
UNION ALL SELECT 'fact_population', count(*) FROM popfact
