-- requires: _star
SELECT iso3, country_name AS source_name, market_year, attribute_description, reporting_area,
       CAST(value * 60000 AS DECIMAL(24,4)) AS value_kg, load_batch
FROM kept
