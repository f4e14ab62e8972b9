-- requires: _star
, old_fact AS (
  SELECT iso3, market_year,
    sum(CASE WHEN attribute_description = 'Production' THEN coalesce(value, 0) END) AS a,
    sum(CASE WHEN attribute_description = 'Imports' THEN coalesce(value, 0) END) AS b,
    sum(CASE WHEN attribute_description = 'Exports' THEN coalesce(value, 0) END) AS c,
    sum(CASE WHEN attribute_description = 'Domestic Consumption' THEN coalesce(value, 0) END) AS d,
    sum(CASE WHEN attribute_description = 'Beginning Stocks' THEN coalesce(value, 0) END) AS e,
    sum(CASE WHEN attribute_description = 'Ending Stocks' THEN coalesce(value, 0) END) AS f
  FROM kept WHERE load_batch <= 60 GROUP BY iso3, market_year
)
SELECT n.iso3, n.market_year,
  CASE WHEN o.iso3 IS NULL THEN 'new' ELSE 'changed' END AS change
FROM fact n LEFT JOIN old_fact o ON o.iso3 = n.iso3 AND o.market_year = n.market_year
WHERE o.iso3 IS NULL
   OR n.production_kg IS DISTINCT FROM CAST(o.a * 60000 AS DECIMAL(24,4))
   OR n.imports_kg IS DISTINCT FROM CAST(o.b * 60000 AS DECIMAL(24,4))
   OR n.exports_kg IS DISTINCT FROM CAST(o.c * 60000 AS DECIMAL(24,4))
   OR n.domestic_consumption_kg IS DISTINCT FROM CAST(o.d * 60000 AS DECIMAL(24,4))
   OR n.beginning_stocks_kg IS DISTINCT FROM CAST(o.e * 60000 AS DECIMAL(24,4))
   OR n.ending_stocks_kg IS DISTINCT FROM CAST(o.f * 60000 AS DECIMAL(24,4))
