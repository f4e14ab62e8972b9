SELECT unit_description, attribute_description, count(*) AS n_rows, count(DISTINCT country_name) AS n_names
FROM supply_obs
WHERE attribute_description IN ('Production', 'Imports', 'Exports', 'Domestic Consumption', 'Beginning Stocks', 'Ending Stocks')
GROUP BY unit_description, attribute_description
