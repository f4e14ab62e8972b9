SELECT country_code, country_name, market_year, attribute_description, unit_description, value, reporting_area,
       load_batch, loaded_at
FROM supply_obs
