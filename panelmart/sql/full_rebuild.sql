-- requires: _marts
SELECT 'dim_country' AS table_name, count(*) AS row_count FROM dim
UNION ALL SELECT 'fact_coffee', count(*) FROM fact
UNION ALL SELECT 'fact_population', count(*) FROM popfact
UNION ALL SELECT 'consumption_per_capita', count(*) FROM panel
UNION ALL SELECT 'market_growth', count(*) FROM panel
UNION ALL SELECT 'market_scorecard', count(*) FROM scorecard
UNION ALL SELECT 'global_trend', count(*) FROM trend
UNION ALL SELECT 'per_capita_growth', count(*) FROM pcg
