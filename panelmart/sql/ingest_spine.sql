SELECT line_no, iso3_code AS iso3, label_en AS country_name, iso2_code AS iso2, continent, region FROM area_codes
