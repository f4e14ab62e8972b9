-- requires: _star
SELECT 'fact_coffee' AS table_name, iso3, count(*) AS n_rows FROM fact
WHERE iso3 IS NOT NULL AND iso3 NOT IN (SELECT iso3 FROM dim) GROUP BY iso3
UNION ALL
SELECT 'fact_population', iso3, count(*) FROM popfact
WHERE iso3 IS NOT NULL AND iso3 NOT IN (SELECT iso3 FROM dim) GROUP BY iso3
