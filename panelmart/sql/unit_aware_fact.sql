-- requires: _star
SELECT iso3, CAST(market_year AS SMALLINT) AS market_year,
  CAST(sum(CASE WHEN attribute_description = 'Production' THEN v END) AS DECIMAL(24,4)) AS production_kg,
  CAST(sum(CASE WHEN attribute_description = 'Imports' THEN v END) AS DECIMAL(24,4)) AS imports_kg,
  CAST(sum(CASE WHEN attribute_description = 'Exports' THEN v END) AS DECIMAL(24,4)) AS exports_kg,
  CAST(sum(CASE WHEN attribute_description = 'Domestic Consumption' THEN v END) AS DECIMAL(24,4)) AS domestic_consumption_kg,
  CAST(sum(CASE WHEN attribute_description = 'Beginning Stocks' THEN v END) AS DECIMAL(24,4)) AS beginning_stocks_kg,
  CAST(sum(CASE WHEN attribute_description = 'Ending Stocks' THEN v END) AS DECIMAL(24,4)) AS ending_stocks_kg
FROM (
  SELECT iso3, market_year, attribute_description,
         coalesce(value, 0) * CASE coalesce(unit_description, '(1000 60 KG BAGS)')
           WHEN '(1000 60 KG BAGS)' THEN 60000 WHEN '(60 KG BAGS)' THEN 60 WHEN '(1000 MT)' THEN 1000000 END AS v
  FROM kept
)
GROUP BY iso3, market_year
