SELECT country_code, country_name FROM population_wide
WHERE country_code NOT IN (SELECT iso3_code FROM area_codes)
