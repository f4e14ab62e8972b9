SELECT DISTINCT iso3_code AS iso3 FROM area_codes
EXCEPT
SELECT country_code FROM population_wide
