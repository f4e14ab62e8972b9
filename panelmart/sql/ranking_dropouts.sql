-- requires: _marts
SELECT s.iso3, s.country_name, s.latest_year, CAST(max(p.year) AS SMALLINT) AS last_population_year
FROM scorecard s LEFT JOIN popfact p USING (iso3)
WHERE s.population IS NULL
GROUP BY s.iso3, s.country_name, s.latest_year
