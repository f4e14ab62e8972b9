-- requires: _star
, fates AS (
  SELECT o.load_batch, o.attribute_description, o.value,
    CASE WHEN r.tier IN ('excluded', 'unresolved') THEN r.tier
         WHEN o.attribute_description NOT IN ('Production', 'Imports', 'Exports', 'Domestic Consumption', 'Beginning Stocks', 'Ending Stocks')
              THEN 'other attribute'
         WHEN o.market_year IS NULL THEN 'no year' WHEN o.value IS NULL THEN 'blank' ELSE 'counted' END AS fate
  FROM supply_obs o JOIN resolution r ON r.source_name IS NOT DISTINCT FROM o.country_name
)
SELECT load_batch, attribute_description, fate, count(*) AS n_rows, CAST(sum(value) * 60000 AS DECIMAL(38,4)) AS value_kg
FROM fates GROUP BY load_batch, attribute_description, fate
