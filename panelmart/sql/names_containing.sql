SELECT country_name AS source_name, CAST(min(market_year) AS SMALLINT) AS first_year,
       CAST(max(market_year) AS SMALLINT) AS last_year, count(*) AS n_rows
FROM supply_obs WHERE contains(country_name, 'Old ') GROUP BY country_name
