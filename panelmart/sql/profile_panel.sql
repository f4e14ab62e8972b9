SELECT count(*) AS n_rows, count(DISTINCT country_name) AS n_names, count(DISTINCT country_code) AS n_codes,
       CAST(min(market_year) AS SMALLINT) AS min_year, CAST(max(market_year) AS SMALLINT) AS max_year,
       coalesce(list_sort(list(DISTINCT unit_description) FILTER (WHERE unit_description IS NOT NULL)), []) AS units,
       coalesce(list_sort(list(DISTINCT attribute_description) FILTER (WHERE attribute_description IS NOT NULL)), []) AS attributes
FROM supply_obs
