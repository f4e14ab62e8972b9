-- requires: _marts
SELECT s.iso3, s.country_name, s.continent, s.kg_per_capita, s.population,
       round_even(g.per_capita_growth_5y * 100 * 10, 0) / 10 AS growth_pct
FROM scorecard s JOIN pcg g USING (iso3)
WHERE s.population > 5000000 AND g.per_capita_growth_5y IS NOT NULL
