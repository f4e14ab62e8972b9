SELECT country_code, country_name, market_year, attribute_description, unit_description, value, reporting_area,
       count(*) AS n_rows, count(DISTINCT load_batch) AS n_loads
FROM supply_obs
GROUP BY country_code, country_name, market_year, attribute_description, unit_description, value, reporting_area
HAVING count(*) > 1
