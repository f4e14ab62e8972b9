-- requires: _marts
SELECT 'consumption_per_capita' AS table_name, count(*) AS row_count FROM panel
UNION ALL SELECT 'market_growth', count(*) FROM panel
UNION ALL SELECT 'market_scorecard', count(*) FROM scorecard
UNION ALL SELECT 'global_trend', count(*) FROM trend
UNION ALL SELECT 'per_capita_growth', count(*) FROM pcg
