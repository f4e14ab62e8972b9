-- requires: _star
SELECT country_code, year, population FROM pop_long
