spine AS (
  SELECT line_no, iso3_code AS iso3, label_en AS country_name, iso2_code AS iso2, continent, region FROM area_codes
),
name_keys AS (
  SELECT source_name,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(strip_accents(source_name), '[^\x00-\x7F]', '', 'g')),
              '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) AS match_key
  FROM (SELECT DISTINCT country_name AS source_name FROM supply_obs)
),
label_keys AS (
  SELECT line_no, iso3,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(strip_accents(country_name), '[^\x00-\x7F]', '', 'g')),
              '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) AS match_key
  FROM spine WHERE country_name IS NOT NULL
),
lookup AS (
  SELECT match_key, arg_max(iso3, line_no) AS iso3, count(*) AS n_lines
  FROM label_keys WHERE match_key <> '' GROUP BY match_key
),
rules AS (
  SELECT source_name,
         bool_or(action = 'exclude') AS excluded,
         arg_max_null(iso3, line_no) FILTER (WHERE action = 'map') AS map_target,
         count(*) AS n_rules,
         bool_or(action = 'map') AS has_map
  FROM name_overrides WHERE action IN ('map', 'exclude') GROUP BY source_name
),
resolution AS (
  SELECT k.source_name, k.match_key,
         CASE WHEN coalesce(r.excluded, false) THEN 'excluded'
              WHEN k.match_key <> '' AND l.iso3 IS NOT NULL THEN 'exact'
              WHEN k.source_name IS NOT NULL AND r.map_target IN (SELECT iso3 FROM spine) THEN 'override'
              ELSE 'unresolved' END AS tier,
         l.iso3 AS exact_iso3, r.map_target, coalesce(r.has_map, false) AS has_map
  FROM name_keys k LEFT JOIN rules r USING (source_name) LEFT JOIN lookup l USING (match_key)
),
mapping AS (
  SELECT source_name, CASE WHEN tier = 'exact' THEN exact_iso3 ELSE map_target END AS iso3
  FROM resolution WHERE tier IN ('exact', 'override')
),
codes AS (SELECT DISTINCT iso3 FROM mapping WHERE iso3 IS NOT NULL),
dim AS (
  SELECT iso3, country_name, iso2, continent, region FROM spine
  WHERE iso3 IN (SELECT iso3 FROM codes)
  QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY line_no) = 1
),
kept AS (
  SELECT o.*, m.iso3 FROM supply_obs o JOIN mapping m ON o.country_name = m.source_name
  WHERE o.market_year IS NOT NULL
    AND o.attribute_description IN ('Production', 'Imports', 'Exports', 'Domestic Consumption', 'Beginning Stocks', 'Ending Stocks')
),
fact AS (
  SELECT iso3, CAST(market_year AS SMALLINT) AS market_year,
    CAST(sum(CASE WHEN attribute_description = 'Production' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS production_kg,
    CAST(sum(CASE WHEN attribute_description = 'Imports' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS imports_kg,
    CAST(sum(CASE WHEN attribute_description = 'Exports' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS exports_kg,
    CAST(sum(CASE WHEN attribute_description = 'Domestic Consumption' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS domestic_consumption_kg,
    CAST(sum(CASE WHEN attribute_description = 'Beginning Stocks' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS beginning_stocks_kg,
    CAST(sum(CASE WHEN attribute_description = 'Ending Stocks' THEN coalesce(value, 0) END) * 60000 AS DECIMAL(24,4)) AS ending_stocks_kg
  FROM kept GROUP BY iso3, market_year
),
pop_long AS (
  SELECT country_code, CAST(substr(period, 2) AS SMALLINT) AS year, CAST(trunc(cell) AS BIGINT) AS population
  FROM (UNPIVOT (SELECT country_code, COLUMNS('^y[0-9]{4}$') FROM population_wide)
        ON COLUMNS('^y[0-9]{4}$') INTO NAME period VALUE cell)
  WHERE cell IS NOT NULL AND NOT isnan(cell)
),
popfact AS (
  SELECT country_code AS iso3, year, population FROM pop_long WHERE country_code IN (SELECT iso3 FROM codes)
)
