-- requires: _star
SELECT table_name, key_value, n_rows FROM (
  SELECT 'dim_country' AS table_name, coalesce(CAST(iso3 AS VARCHAR), '') AS key_value, count(*) AS n_rows,
         bool_or(iso3 IS NULL) AS has_null FROM dim GROUP BY 2
  UNION ALL
  SELECT 'fact_coffee', coalesce(CAST(iso3 AS VARCHAR), '') || '|' || coalesce(CAST(market_year AS VARCHAR), ''), count(*),
         bool_or(iso3 IS NULL OR market_year IS NULL) FROM fact GROUP BY 2
  UNION ALL
  SELECT 'fact_population', coalesce(CAST(iso3 AS VARCHAR), '') || '|' || coalesce(CAST(year AS VARCHAR), ''), count(*),
         bool_or(iso3 IS NULL OR year IS NULL) FROM popfact GROUP BY 2
) WHERE n_rows > 1 OR has_null
